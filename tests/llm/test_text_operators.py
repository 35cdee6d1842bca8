"""The text operators against brute force, round trips and held-out rows. All texts are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from xxhash import xxh64_intdigest

from fundlake.llm import (decontamination, html_text, line_dedup, nearest, quality, queries, sentence_pieces, simhash,
                          token_counts, url_filter)
from fundlake.llm.components import connected_components

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = "the old river runs past a quiet mill and over green stones towards some distant sea é ñandú 42".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts):
    """Documents numbered from 1, with columns whose names the operators use themselves."""
    rows = [(i, t, "x", None) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string, lines bigint")


ODD = [None, "", " \n\t ", "one", "..."]


def test_contamination_equals_brute_force(spark, monkeypatch):
    items = [(1, prose(1, 30)), (2, prose(2, 5)), (3, prose(1, 30)), (4, None), (5, ""), (None, prose(9, 14))]
    texts = [*ODD, prose(3, 40), prose(3, 20) + " " + prose(1, 30).upper(), prose(2, 5) + " " + prose(4, 300), prose(2, 5),
             prose(1, 13) + " zzz " + prose(1, 30), prose(1, 30)] * 2
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        found = split(text)
        for k in range(max(1, len(found) - 12) if found else 0):
            windows.setdefault(tuple(found[k:k + 13]), set()).update([item] if item else [])
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 50)
    for pass_words in (10, 1_000_000):
        docs, found = decontamination.find_phrases(documents(spark, texts), benchmark, pass_words=pass_words)
        got = {r.doc_id: r[1] for r in docs.select("doc_id", found.alias("f")).collect()}
        for i, text in enumerate(texts, 1):
            own, hit, owners = split(text), set(), set()
            for phrase, ids in windows.items():
                for k in range(len(own) - len(phrase) + 1):
                    if tuple(own[k:k + len(phrase)]) == phrase:
                        hit.update(range(k, k + len(phrase)))
                        owners |= ids
            assert got[i].n_words == len(own) and got[i].item_ids == sorted(map(str, owners))
            assert {p for s in got[i].spans for p in range(s.first, s.last + 1)} == hit


def test_contamination_report_and_removal(spark):
    benchmark = spark.createDataFrame([(7, prose(1, 30))], "item_id bigint, text string")
    docs = documents(spark, [prose(1, 30), prose(1, 13) + " x" * 400, prose(5, 50), None])
    report = {r.doc_id: r for r in decontamination.contamination_report(docs, benchmark).collect()}
    assert [report[i].contaminated for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert report[2].n_hit == 13 and report[1].items_sha256 == hashlib.sha256(b"7").hexdigest()
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4}
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == 4


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [2, 3])
def test_near_duplicates_equal_brute_force(spark, distance):
    base = prose(11, 400).split()
    texts = [*ODD, "A b", "a B"]
    for i in range(60):
        words = list(base) if i % 3 else prose(i, 50).split()
        for k in random.Random(i).sample(range(len(words)), i % 7):
            words[k] = "changed"
        texts.append(" ".join(words))
    prints = [plain_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= distance:
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts), max_distance=distance).collect()}
    for i, p in enumerate(prints):
        assert (got[i + 1].fingerprint, got[i + 1].component_id) == (f"{p:016x}", root[i] + 1)


def test_every_group_keeps_one_row_whatever_its_ids(spark):
    a, b, c, d = (" ".join(distinct_words(seed, 80)) for seed in range(4))
    rows = [(None, a), (None, b), (None, b), (5, b), (5, c), (5, c), (7, c), (7, d), (None, None), (None, None)]
    kept = simhash.keep_representatives(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame(
        [(None, a), (5, b), (5, c), (7, d), (None, None)], "doc_id bigint, text string").collect()))


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a bigint, b bigint")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
    assert connected_components(links.limit(0)).count() == 0


def test_repeated_lines_go_and_first_ones_stay(spark):
    texts = ["a\nb\nc\nd\ne", "x\na\nb\n\nc\nd\ny", "a\nb", None, "", "q\nr\ns\nq\nr\ns", "a\nb\nc\nd\ne"]
    out = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.dedup_lines(documents(spark, texts)).collect()}
    assert [out[i] for i in range(1, 8)] == [
        (texts[0], 0), ("x\ny", 5), ("a\nb", 0), (None, 0), ("", 0), ("q\nr\ns", 3), ("", 5)]


def test_rows_of_equal_id_are_cut_by_their_own_lines(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\nd"), (2, "x\ny\nz\nw"), (2, "x\ny\nz\nw"), (None, "a\nb\nc"), (None, None)]
    out = line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "", r.lines_removed) for r in out) == [
        (0, "", 0), (0, "a\nb\nc", 0), (1, "", 3), (2, "d", 3), (2, "x\ny\nz\nw", 0), (2, "x\ny\nz\nw", 0)]


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    texts = [*ODD, "  two  spaces\n", "international" * 40, prose(1, 300), "é🙂" * 90, "a" * 400, "   " * 50 + "x"]
    library = SentencePieceProcessor(model_file=PIECES)
    for size in (7, 64, 100_000):
        encoded = sentence_pieces.encode(documents(spark, texts), PIECES, chunk_chars=size)
        rows = {r.doc_id: r for r in sentence_pieces.decode(encoded, PIECES).collect()}
        for i, text in enumerate(texts, 1):
            assert rows[i].token_ids == library.encode(text or "") and rows[i].text == (text or "")


def test_decoded_ids_equal_the_library():
    with open(PIECES, "rb") as file:
        decoder = sentence_pieces.Decoder(file.read())
    library, draw = decoder.library, random.Random(3)
    size = library.get_piece_size()
    # made-up ids: any pieces, bytes that form no character (3 to 258) and control pieces (1 and 2)
    made_up = [[draw.randrange(low, high) for _ in range(draw.randint(0, 6))]
               for low, high in ((259, size), (0, 1), (3, 259), (0, 300), (0, size)) for _ in range(300)]
    single = [[i] for i in range(size)] + [[300, i] for i in range(size)]
    for ids in (made_up, single, *([row] for row in made_up)):
        assert decoder.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == library.decode(ids)
    for outside in (-1, size):
        with pytest.raises(IndexError):
            decoder.decode(pa.array([[300, outside]], pa.list_(pa.int32())))


def test_ordinary_texts_are_decoded_from_the_table_of_pieces():
    with open(PIECES, "rb") as file:
        decoder = sentence_pieces.Decoder(file.read())
    texts = ["", "one", "  two  spaces\n", "é🙂 ñandú", "漢字", prose(1, 300)]
    ids = pa.array(decoder.library.encode(texts), pa.list_(pa.int32()))
    decoder.library = None  # it takes far longer, since it handles every id by itself
    assert decoder.decode(ids).to_pylist() == texts
    assert decoder.decode(ids[2:5]).to_pylist() == texts[2:5] and decoder.decode(ids[:0]).to_pylist() == []


def test_transfer_matrices_combine_in_any_order():
    draw = random.Random(5)
    a, b, c = ({((0, draw.randint(0, 3)), (0, draw.randint(0, 3))): -float(draw.randint(1, 9)) for _ in range(9)} for _ in "abc")
    combine = sentence_pieces.combine
    assert combine(combine(a, b), c) == combine(a, combine(b, c))


def test_quality_on_held_out_texts(spark):
    texts = [prose(i, 60) + (" vile!" * 3 if i % 3 == 0 else " %%% $$$" * 9 if i % 3 == 1 else "") for i in range(600)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 3 == 1, 1).otherwise(0).alias("toxic"),
                         F.when(F.col("doc_id") % 3 == 2, 0).otherwise(1).alias("quality"))
    model = quality.train(docs, quality.grade_labels(labels.where("doc_id <= 400")), 3)
    assert (np.diff(model.thresholds) > 0).all()
    rows = quality.quality_scores(docs.where("doc_id > 400"), model).collect()
    assert np.mean([r.keep == (r.doc_id % 3 == 0) for r in rows]) > 0.97
    assert quality.keep_good(documents(spark, ODD), model).columns == docs.columns
    untrained = quality.train(docs, quality.grade_labels(labels.limit(0)), 3)
    assert quality.quality_scores(documents(spark, ODD), untrained).count() == len(ODD)


def test_fit_is_bounded_where_documents_share_an_id(spark, monkeypatch):
    docs = spark.range(500).select(F.lit(7).cast("bigint").alias("doc_id"), F.concat(F.lit("made up text "), "id").alias("text"))
    ratings = spark.createDataFrame([(7, 1), (7, 0), (8, 1)], "doc_id bigint, grade int")
    fitted_on = []
    monkeypatch.setattr(quality, "fit", lambda texts, grades, n_grades: fitted_on.append(len(texts)))
    for limit in (20, 5000):
        quality.train(docs, ratings, 2, max_documents=limit)
    assert fitted_on == [20, 1000]


def test_without_ratings_all_documents_are_kept(spark):
    docs = documents(spark, [prose(1, 50), *ODD])
    labels = spark.createDataFrame([(1, None, 0), (2, 1, None)], "doc_id bigint, quality int, toxic int")
    for rated in (labels, labels.limit(0)):
        model = quality.train(docs, quality.grade_labels(rated), n_grades=3)
        assert quality.quality_scores(docs, model).where("keep").count() == quality.keep_good(docs, model).count() == 6


def test_counts_follow_edits():
    with open(RANKS, "rb") as file:
        counter = token_counts.Counter(file.read())
    draw = random.Random(2)
    for seed in range(60):
        text = draw.choice([prose(seed, 120), "", "a", "x  y\n\n z" * 20])
        tree = token_counts.Tree.build(text, counter, draw.choice([1, 10, 100]))
        for _ in range(5):
            first = draw.randint(0, len(text))
            text = tree.edit(text, (first, first + draw.choice([0, 1, 40]), draw.choice(["", " ", "new words", "\n"])), counter)
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(counter.encode(text)))


def test_edits_encode_little(spark):
    docs = documents(spark, [prose(1, 5000), None]).withColumn("edits", F.expr(
        "array(named_struct('first', 100, 'last', 105, 'new', 'word'), null)"))
    rows = {r.doc_id: r for r in token_counts.token_changes(docs, RANKS).collect()}
    assert 0 < rows[1].encoded_chars < 4000 < rows[1].chars
    assert rows[2].tokens_before == 0


def test_url_rules_and_templates(spark):
    urls = ["http://A.Example.NET/en/1?x", "https://b.net/x#y", "http://b.net", "mailto:x", None, "http://q.org/fr/", "://x.com/a/1"]
    rules = (("block", "net/"), ("allow", "example.net/en/"), ("allow", "org/fr/"))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules).collect()}
    assert [out[i] for i in range(7)] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("b.net", "/x", "net/", "block"), ("b.net", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("q.org", "/fr/", "org/fr/", "allow"), ("x.com", "/a/1", None, "allow")]
    many = spark.range(200).select(F.col("id").alias("page_id"), F.when(F.col("id") < 100, F.concat(F.lit("http://h.com/spam/"), "id"))
                                   .otherwise(F.concat(F.lit("http://h.com/news/"), "id")).alias("url"))
    rated = many.where("page_id % 2 = 0").select("page_id", (F.col("page_id") < 100).alias("unwanted"))
    verdicts = url_filter.filter_urls(many, (), rated).groupBy("template", "verdict").count().collect()
    assert {tuple(r) for r in verdicts} == {("/spam/*", "block", 100), ("/news/*", "allow", 100)}


def test_labels_of_documents_decide_pages_without_a_rule(spark, scratch):
    pages = spark.range(80).select(F.col("id").alias("page_id"), F.concat(
        F.when(F.col("id") < 40, "https://bad.org/en/").otherwise("https://good.org/en/"), "id",
        F.element_at(F.array(F.lit(""), F.lit(".html?x=1"), F.lit("#top")), (F.col("id") % 3 + 1).cast("int"))).alias("url"))
    labels = spark.range(0, 80, 2).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), (F.col("id") < 40).cast("int").alias("toxic"))
    pages.write.parquet(f"{scratch}/pages.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    verdicts = queries.filtered_urls(spark, scratch).groupBy("host", "verdict").count().collect()
    assert {tuple(r) for r in verdicts} == {("bad.org", "block", 40), ("good.org", "allow", 40)}


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "DATA_BLOCK", 40)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 7)
    draw = np.random.default_rng(4)
    vectors = [(i, draw.normal(size=8).round(2).tolist()) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 450)]
    odd = [(900, None), (901, [1.0, None] + [0.0] * 6), (902, [float("nan")] * 8), (None, [9.0] * 8)]
    table = nearest.integer_vectors(spark.createDataFrame(vectors + odd, "id bigint, vector array<double>"), "vector")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.top_k(table.where("id % 50 = 0"), table, 5).collect()}
    whole = np.floor(256 * np.array([v for _, v in vectors])).astype(np.int64)
    for q in range(0, 450, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(450), -scores)) if i != q][:5]
        assert [got[q, r + 1] for r in range(5)] == [(i, scores[i]) for i in best]
    assert nearest.top_k(table.limit(0), table, 5).count() == 0


def test_page_layout():
    html = ("<title>no</title><h1>Head &amp; more</h1>in <b>bold</b><p>one<p>two<br>three<ul><li>a<li>b<ol><li>x</ol></ul>"
            "<table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table><div hidden>no</div><script>'</p>'</script>end")
    assert html_text.page_text(html) == ("Head & more\n\nin bold\n\none\n\ntwo\nthree\n\n- a\n- b\n  1. x\n\n"
                                         "Name       Qty\napple pie  3\n\nend")
    assert html_text.page_text("<div>" * 20_000 + "deep") == "deep"
    assert html_text.page_text("a < b <i") == "a < b"


@pytest.mark.parametrize("html, text", [
    ('a <a href="x"">b</a> c', "a b c"), ("a <i title='Bob's page'>b</i> it's c", "a b it's c"), ('a <a href="x>b</a> c', "a b c"),
    ('a <a href="x>b</a> "c', "a b \"c"), ('a <i title="1 > 0" hidden>b</i> c', "a c"), ("a <i x=y='>b</i> c'>d", "a b c'>d"),
    ("<html><head><meta charset=utf-8><title>no</title>\n<p>a", "a"), ("<head><style>no</style> a <b>b</b>", "a b"),
    ("<head><noscript><img></noscript><title>no</title></head>a", "a")])
def test_text_behind_malformed_tags_and_open_heads_stays(html, text):
    assert html_text.page_text(html) == text


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>x"), (3, "<p>x")], "page_id bigint, html string")
    assert sorted(map(str, html_text.extract_text(pages).collect())) == sorted(
        ["Row(page_id=1, text=None)", "Row(page_id=2, text='')", *["Row(page_id=3, text='x')"] * 2])


def distinct_words(seed: int, n: int) -> list[str]:
    letters = random.Random(seed)
    return ["".join(letters.choices("abcdefghij", k=6)) for _ in range(n)]


def longest_similar_stretch(a: list[str], b: list[str]) -> int:
    """Words of ``a`` from one equal word to another, at least 0.8 of them equal to those at the same places in ``b``."""
    same = [x == y for x, y in zip(a, b)]
    return max(q - p + 1 for p in range(len(a)) for q in range(p, len(a))
               if same[p] and same[q] and sum(same[p:q + 1]) >= 0.8 * (q - p + 1))

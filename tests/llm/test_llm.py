"""Training-data operators against brute force, round trips and odd rows.

All texts, credentials and vectors here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farfield.llm import cosine_groups, credentials, jaccard_join, language_id, mixture, pieces, severity
from farfield.llm import token_coder, token_files, top_products, web_records
from farfield.session import checkpoint_root

DOCS = "doc_id long, text string, source string, extra int"


def made_up_texts(seed: int, count: int, words: int, vocabulary: int = 4000) -> list[str]:
    rng = np.random.default_rng(seed)
    return [" ".join(f"w{k}" for k in rng.integers(0, vocabulary, rng.integers(1, words))) for _ in range(count)]


def odd_texts() -> list[str | None]:
    return [None, "", " \n", "one", "One", "a b c", "x " * 30_000]


def test_similar_documents_equal_brute_force(spark):
    texts = made_up_texts(1, 60, 120) + made_up_texts(2, 40, 14)
    for text in list(texts):  # copies with a word changed, dropped or nothing at all
        words = text.split()
        texts += [" ".join(["changed", *words[1:]]), " ".join(words[:-1]), text.upper()]
    texts += odd_texts()
    rows = [(k, t, None, 0) for k, t in enumerate(texts)]
    got = {r.doc_id: r for r in jaccard_join.similar_documents(spark.createDataFrame(rows, DOCS), 3, 80).collect()}

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    assert [got[k].component_id for k in range(len(sets))] == root
    assert [got[k].n_shingles for k in range(len(sets))] == list(map(len, sets))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three, four = [" ".join(f"{x}{k}" for k in range(30)) for x in "abcd"]
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (None, four), (None, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == [one, two, three, four]


def vectors(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(300, 8))
    rows[100:200] = rows[:100] + rng.normal(size=(100, 8)) * 0.15
    table = [(k, v.tolist()) for k, v in enumerate(rows)]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [None] + [1.0] * 7), (905, [1.0])]
    return rows, spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")


def test_vector_links_equal_brute_force(spark):
    rows, table = vectors(spark)
    got = {r.vec_id: r for r in cosine_groups.similar_vectors(table).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    assert [got[k].n_links for k in range(300)] == ((unit @ unit.T >= 0.95).sum(1) - 1).tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k in range(900, 906))


def test_top_products_equal_brute_force(spark):
    rows, table = vectors(spark)
    got = sorted(map(tuple, top_products.top_products(table, F.col("vec_id") % 50 == 0, 4).where("vec_id < 900 and query_id < 900").collect()))
    whole = np.vstack([np.floor(rows * 256), np.zeros((1, 8))]).astype(int)  # the zero vector takes part
    want = []
    for q in range(0, 300, 50):
        scores = [(-int(whole[q] @ v), k) for k, v in enumerate(whole) if k != q]
        want += [(q, rank, k, -s) for rank, (s, k) in enumerate(sorted(scores)[:4], 1) if k < 300]
    assert got == want


@pytest.mark.parametrize("ids", [[], [7], [49407] * 3, np.random.default_rng(0).zipf(1.3, 70_000) % 49408])
def test_token_blocks_round_trip(ids):
    block = token_coder.encode_ids(np.array(ids, np.int64))
    assert token_coder.decode_ids(block).tolist() == list(ids)
    with pytest.raises(ValueError):
        token_coder.decode_ids(block[:-5] + bytes([block[-5] ^ 1]) + block[-4:])


def test_word_tokens_equal_whole_text_tokens():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = token_files.WordTokenizer(file.read())
    texts = ["Don't STOP, it's 3.14!", "", "É́té <|endoftext|> x y", "a'b''s !'s €, ß—ü²", "漢字🙂 İΣ"]
    for text in texts:
        ids, _ = tokenizer.encode(pa.array([text], pa.large_string()))
        assert ids.tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_best_segmentations_equal_full_enumeration():
    model = pieces.PieceModel(pieces.piece_model())

    def every(text):
        if not text:
            return [0.0]
        found = []
        for k in range(1, len(text) + 1):
            piece = model.plain.get(text[:k])
            if piece is not None or k == 1:
                score = model.scores[piece] if piece is not None else model.unknown
                found += [score + rest for rest in every(text[k:])]
        return found

    words = [" the", " thing.", "\nab", " é漢a"]
    _, _, scores, gaps = pieces.best_segmentations(model, words)
    for word, score, gap in zip(words, scores, gaps):
        want = sorted(every(word.replace(" ", pieces.SPACE)), reverse=True)
        assert np.allclose([s for s, _ in model.n_best(word, 5)], want[:5])
        assert np.isclose(score, want[0]) and (len(want) == 1 or np.isclose(score - gap, want[1]))


def test_segmented_texts_round_trip(spark):
    rows = [(k, t, None, 0) for k, t in enumerate(odd_texts() + ["Two  words\n", " lead"])]
    got = pieces.segment_texts(spark.createDataFrame(rows, DOCS), pieces.piece_model()).collect()
    assert len(got) == len(rows) and all(r.round_trip for r in got)


def test_mixture_meets_targets_and_repeats_itself(spark):
    texts = made_up_texts(5, 400, 300)
    rows = [(k, t, ["a", "b", "c", None][k % 4 if k % 3 else 0], 0) for k, t in enumerate(texts + odd_texts())]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted(map(tuple, mixture.mixed_words(docs).collect()))
    assert got == sorted(map(tuple, mixture.mixed_words(docs.repartition(5)).collect()))
    assert [r[1] for r in got] == [len((t or "").split()) for t in texts + odd_texts()]
    assert all(taken <= 2 * size for _, size, _, _, taken in got)
    for target in {r[3] for r in got}:
        assert abs(sum(r[4] for r in got if r[3] == target) - target) <= max(256, 0.03 * target)


def test_credentials_are_linked_only_in_scope(spark):
    secret = "aB3" * 12
    rows = [
        (1, f"🙂 user_name = bob77\n{secret}", None, 0), (2, "user_name = bob77", None, 0),
        (3, f"user_name = bob77\n\n{secret}", None, 0), (4, "secret=token:abcdefgh", None, 0),
        (5, "password=abcdefgh", None, 0), (None, None, None, 0),
    ]
    got = {r.doc_id: r.spans for r in credentials.find_credentials(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: "identifier:2:19,random:20:56", 2: "", 3: "", 4: "", 5: "assign:0:17", None: ""}


def test_languages_and_severity_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language_id.identify_documents(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    graded = severity.label_severities(spark.read.parquet(f"{sf001}/labels.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    model = severity.fit_severity(docs.where(~held), graded, 3)
    scored = severity.score_severity(docs.where(held), model).join(graded.withColumnRenamed("severity", "true"), "doc_id").collect()
    toxic, clean = ([r.severity for r in scored if (r.true > 0) == t] for t in (True, False))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.7


def test_few_toxic_documents_among_many_are_found(spark, monkeypatch):
    monkeypatch.setattr(severity, "SAMPLE_DOCS", 400)
    texts = made_up_texts(3, 4100, 60)  # made up for the test, as are the insults
    toxic = [k % 100 == 0 for k in range(len(texts))]
    texts = [f"{t} insult{k // 100 % 4} {t}" if bad else t for k, (t, bad) in enumerate(zip(texts, toxic))]
    rows = [(k, t, int(bad)) for k, (t, bad) in enumerate(zip(texts, toxic))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, severity int")
    scored = severity.score_severity(docs, severity.fit_severity(docs, docs, 3)).where("toxic").collect()
    found = [toxic[r.doc_id] for r in scored]
    assert sum(found) >= 0.9 * sum(toxic) and sum(found) >= 0.9 * len(found)


def test_languages_with_long_texts_only_are_learned(spark):
    rng = np.random.default_rng(4)
    one, other = (["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(400)] for _ in range(2))  # made-up languages
    text = lambda words, count: " ".join(rng.choice(words, count))
    rows = [(k, text(one, 100), "short") for k in range(300)] + [(1000, text(other, 20_000), "long")]
    learned = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(learned["long"]) == len(learned["short"]) == language_id.DICTIONARY_BYTES
    new = spark.createDataFrame([(1, text(other, 3000)), (2, text(one, 50))], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.identify_language(new, learned).collect()} == {1: "long", 2: "short"}


def test_derived_records_refer_to_their_response(spark):
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T &amp; U</title><script>var x='</p>'</script><p>One <b>two</b><p>3 <a href=/n>n</a><script>"
    rows = [("<urn:uuid:1>", "http://a.example/b", None, "sha1:x", page), ("<urn:uuid:2>", None, None, None, None), (None,) * 5]
    table = spark.createDataFrame(rows, "record_id string, target_uri string, date string, digest string, http binary")
    got = {(r.refers_to, r.record_type): bytes(r.record) for r in web_records.derive_records(table).collect()}
    assert len(got) == 4
    assert got["<urn:uuid:1>", "conversion"].endswith(b"\r\n\r\nOne two\n3 n\r\n\r\n")
    about = got["<urn:uuid:1>", "metadata"]
    assert b"title: T & U" in about and b"outlink: http://a.example/n" in about and b"WARC-Refers-To: <urn:uuid:1>" in about


@pytest.mark.parametrize("chunked", [False, True])
def test_whole_encoded_pages_are_read(chunked):
    body = gzip.compress(b"<p>One") + gzip.compress(b" two</p>")
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: gzip\r\n"
    if chunked:
        head += b"Transfer-Encoding: chunked\r\n"
        body = b"".join(b"%X;x=y\r\n%s\r\n" % (len(x), x) for x in (body[:11], body[11:])) + b"0\r\n\r\n"
    source = {"record_id": "<urn:uuid:1>", "target_uri": None, "date": None, "digest": None, "http": head + b"\r\n" + body}
    assert web_records.derived(source)[1][2].endswith(b"\r\n\r\nOne two\r\n\r\n")


def test_severity_of_null_repeated_and_no_texts(spark):
    rows = [(k, f"rude w{k}" if k % 2 else f"kind w{k}", k % 2) for k in range(40)]  # made-up words
    rows += [(1, "rude again", 1), (1, "rude w1", 1), (50, None, 1), (51, None, None), (None, "rude", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, severity int")
    scored = severity.score_severity(docs, severity.fit_severity(docs, docs, 2)).collect()
    assert len(scored) == len(rows) and len({r.severity for r in scored if r.doc_id in (50, 51)}) == 1
    chance = {r.doc_id: r.severity for r in scored if r.doc_id is not None}
    assert min(chance[k] for k in range(3, 40, 2)) > max(chance[k] for k in range(0, 40, 2))
    nothing = docs.limit(0)
    assert severity.score_severity(nothing, severity.fit_severity(nothing, nothing, 2)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_secrets_equal_regular_expressions(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    kinds = [("assign", assign, 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    want = []
    for doc_id, text in docs.collect():
        spans = [
            (m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, pattern, group, least) in enumerate(kinds)
            for m in pattern.finditer(text or "") if len(m[group]) >= least
        ]
        digest = hashlib.sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest()
        want.append((doc_id, *[sum(s[1] == k for s in spans) for k in range(3)], digest))
    got = credentials.scan_documents(spark, root).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_a_text_full_of_hashes_takes_seconds(spark):
    text = " ".join(f"{k:032x}" for k in range(100_000))  # made-up checksums
    began = time.monotonic()
    row = credentials.find_credentials(spark.createDataFrame([(1, text, None, 0)], DOCS)).first()
    assert row.n_hex == 100_000 and time.monotonic() - began < 60


def test_vectors_of_each_length_are_compared(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [2.0, 0.0, 0.0]), (6, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in cosine_groups.similar_vectors(table).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6)}
    best = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products.top_products(table, F.lit(True), 1, 1).collect()}
    assert best == {(1, 1): (2, 1), (2, 1): (1, 1), (3, 1): (1, 0), (4, 1): (5, 2), (5, 1): (4, 2)}


def test_token_files_hold_all_ids_in_order(spark, odd):
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    start, want = 0, []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    got = token_files.tokenize_documents(spark, odd).orderBy("start").collect()
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == sorted(want)
    assert [r.doc_id for r in got] == [r.doc_id for r in docs]
    for row in got:
        assert row.start == start
        start += row.n_tokens


def test_ids_beyond_the_code_space_are_refused():
    most = token_coder.MOST_IDS - 1
    assert token_coder.decode_ids(token_coder.encode_ids(np.array([most, 0, most]))).tolist() == [most, 0, most]
    for ids in ([most + 1], [-1]):
        with pytest.raises(ValueError):
            token_coder.encode_ids(np.array(ids))


def test_targets_by_filling_sources_up(spark):
    sizes = [("b", 10_000), ("a", 300), ("c", 5000), ("é", 40), (None, 20_000), ("d", 0)]
    names = sorted([n for n, _ in sizes if n is not None]) + [None]
    weight = {n: (3, 1, 2)[k % 3] for k, n in enumerate(names)}
    size, want, open_ = dict(sizes), {}, set(names)
    left = 1.5 * sum(size.values())
    while open_:  # sources that reach twice their size are full; the others share what is left
        share = {n: left * weight[n] / sum(weight[m] for m in open_) for n in open_}
        full = {n for n in open_ if share[n] >= 2 * size[n]}
        want |= {n: 2 * size[n] for n in full} if full else share
        left -= sum(2 * size[n] for n in full)
        open_ = open_ - full if full else set()
    got = mixture.source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(want)


def test_mixed_texts_hold_the_words_taken(spark):
    rows = [(k, t, "ab"[k % 2], k) for k, t in enumerate(made_up_texts(8, 60, 400) + odd_texts())]
    docs = spark.createDataFrame(rows, DOCS)
    taken = {r.doc_id: r.taken for r in mixture.mixed_words(docs).collect()}
    found = dict.fromkeys(taken, 0)
    for row in mixture.mixed_documents(docs).collect():
        words, whole = row.text.split(), rows[row.doc_id][1].split()
        assert row.extra == row.doc_id and (words == whole or set(words) <= set(whole))
        found[row.doc_id] += len(words)
    assert found == taken


def test_all_stages_on_odd_rows(spark):
    """The whole chain keeps further columns whatever they are called, and ends in ids that give the texts back."""
    rng = np.random.default_rng(3)
    tongues = {"xa": list("abcdefg "), "xb": list("mnopqrs ")}  # made-up languages
    rows = [(k, "".join(rng.choice(tongues[lang], 600)), lang, "s1" if k % 3 else None) for k in range(60) for lang in [["xa", "xb"][k % 2]]]
    rows += [(100, rows[0][1], "xa", "s1"), (101, rows[3][1] + " password=abcdefgh", "xb", "s2"), (102, None, None, None), (103, "", "xa", "s1")]
    rows = [(*row, 0, "x", "y", 1, "z", 0.5) for row in rows]
    further = "n_chars long, spans string, found_id string, row_number int, kept string, score double"
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {further}")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, "")
        if name != "pieces":
            assert docs.columns == before.columns
            docs = corpus_pipeline.materialize(docs, spark, "test")
            assert {tuple(r) for r in docs.select("spans", "found_id", "row_number", "kept", "score").collect()} == {("x", "y", 1, "z", 0.5)}
        if name == "near duplicates":
            assert {r.doc_id for r in docs.collect()} == {*range(60)} - {3} | {3}
    found = docs.collect()
    assert found and all(r.round_trip for r in found)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    for found in (
        jaccard_join.similar_documents(docs), credentials.find_credentials(docs), mixture.mixed_words(docs),
        mixture.mixed_documents(docs), cosine_groups.similar_vectors(none), top_products.top_products(none, F.lit(True)),
        language_id.identify_language(docs, {}), pieces.segment_texts(docs, pieces.piece_model()),
    ):
        assert found.count() == 0


def test_chain_removes_what_stages_share(spark, sf0001):
    """After a run only the stages' results are left, and the last one's texts come back from their ids."""
    folder = os.path.join(checkpoint_root(spark), "farfield")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    found = corpus_pipeline.run(spark, sf0001)
    left = {x.rsplit("-", 1)[0] for x in set(os.listdir(folder)) - before}
    assert left == {name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES}
    assert found.count() > 0 and found.where("not round_trip").count() == 0

"""Corpus operators against brute force, round trips and held-out texts, on small made-up rows."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from corpus_pipeline import known_languages
from tillroll.llm import packing, pieces, queries
from tillroll.llm.credentials import find_secrets, label_findings, mask_secrets, train_secret_model
from tillroll.llm.language import identify_language, train_language_filters
from tillroll.llm.near_vectors import link_near_vectors, meetings
from tillroll.llm.neighbours import as_binary, keep_best, nearest_neighbours, search_graph, start_leaves
from tillroll.llm.packing import pack_examples
from tillroll.llm.pieces import add_decoded_text, add_piece_ids, load_pieces
from tillroll.llm.quality import labelled_sample, score_quality, train_byte_network
from tillroll.llm.simhash import group_near_duplicates
from tillroll.llm.substrings import remove_repeated_passages
from tillroll.llm.webpages import extract_main_text

WORDS = ["river", "stone", "Über", "naïve", "42", "cloud,", "bread", "the", "of", "lamp"]
# made up: nulls, empty and blank texts, repeated rows, long and spaceless texts
ODD_TEXTS = [None, "", " \t\n", "one", "one", "  two   spaces\n\n here ", "x" * 30_000, "中文没有空格 é 😀  b", "<|endoftext|> it's",
             "hello  <|endoftext|>  there \n <|endoftext|>", " <|endoftext|> x y"]
SCHEMA = "doc_id long, text string, lang string, value string"


def sentences(count: int, seed: int, words=WORDS) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choices(words, k=draw.randint(5, 120))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    texts = ODD_TEXTS + sentences(60, 1)
    texts += [f"{texts[20]} {texts[21]} {texts[22]}", f"new start {texts[21]} {texts[22]} new end", texts[30], texts[30]]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "clash") for i, t in rows], SCHEMA)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing_places_every_token_once_within_all_limits(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    packed = pack_examples(docs, tokenizer_file("byte_bpe_50k.json"), prompt_col="value", max_tokens=64, max_segments=3,
                           max_loss_tokens=50).toPandas()
    prompt = tokenizer.encode("clash").ids
    for i, text in rows:
        pieces = packed[packed.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert ids == prompt + tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    by_sequence = packed.groupby("sequence_id")
    assert by_sequence.length.sum().max() <= 64 and by_sequence.size().max() <= 3 and by_sequence.loss_tokens.sum().max() <= 50
    for _, pieces in by_sequence:
        pieces = pieces.sort_values("offset")
        assert (pieces.offset == pieces.length.cumsum() - pieces.length).all()


def test_many_short_documents_fill_their_sequences(spark, tmp_path):
    (spark.range(6000).selectExpr("id AS doc_id", "concat('word ', id % 7) AS text").coalesce(1)
     .write.parquet(str(tmp_path / "documents.parquet")))
    packed = queries.document_packing(spark, str(tmp_path))
    # 6,000 texts of three tokens fill eight sequences; the rest is in the last one
    lengths = [r[0] for r in packed.groupBy("sequence_id").agg({"length": "sum"}).select("sum(length)").collect()]
    assert sorted(lengths) == [18000 - 8 * 2048] + [2048] * 8
    assert packed.where("doc_id = 3").select("start", "length", "ids_crc32", "doc_tokens").collect() == [
        (0, 3, zlib.crc32(np.array([*word_ids("word 3"), 1], "<u4").tobytes()), 3)]


def word_ids(text: str) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids


def test_piece_ids_equal_plain_merging_and_decode_back(docs, rows):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    table = load_pieces(tokenizer_file("piece_bpe_32k.model"))
    got = {r.doc_id: r for r in add_decoded_text(add_piece_ids(docs, table), table).collect()}
    for i, text in rows:
        assert got[i].piece_ids == model.encode(text or "") and got[i].decoded_text == (text or "")


@pytest.mark.parametrize("crowd", [50_000, 0])
def test_repeated_passages_equal_brute_force(docs, rows, crowd):
    window, first = 8, {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i, w in words.items():
        for j in range(len(w) - window + 1):
            first.setdefault(tuple(w[j:j + window]), i)
    got = {r.doc_id: r for r in remove_repeated_passages(docs, window=window, crowd=crowd).collect()}
    for i, w in words.items():
        gone = {k for j in range(len(w) - window + 1) if first[tuple(w[j:j + window])] < i for k in range(j, j + window)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept_text == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_simhash_groups_equal_brute_force(docs, rows):
    def fingerprint(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), seed=42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in rows}
    lowest = {i: i for i in prints}
    for _ in prints:
        lowest = {i: min(lowest[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 12) for i in prints}
    for limit in (50_000, 8):
        got = group_near_duplicates(docs, max_bits=12, node_rows=50_000) if limit > 8 else group_near_duplicates(docs, node_rows=8)
        for r in got.collect():
            assert r.fingerprint % 2**64 == prints[r.doc_id]
            assert limit == 8 or r.component_id == lowest[r.doc_id]


def test_languages_and_quality_on_held_out_texts(spark):
    german = ["Straße", "und", "schön", "Brücke", "nicht", "Wasser", "leise", "ein"]
    texts = [(t, lang) for lang, words in (("de", german), ("en", WORDS)) for t in sentences(80, 3, words)]
    frame = spark.createDataFrame([(i, t, lang, str(int(lang == "en"))) for i, (t, lang) in enumerate(texts)], SCHEMA)
    filters = train_language_filters(frame.where("doc_id % 4 > 0"))
    told = identify_language(frame.where("doc_id % 4 = 0"), filters).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.lang_score <= 1 for r in told)
    odd = identify_language(spark.createDataFrame([(1, None), (2, "12 34"), (3, "")], "doc_id int, text string"), filters)
    assert {r.lang_pred for r in odd.collect()} == {"und"}
    short = identify_language(spark.createDataFrame([(1, "of"), (2, "ein"), (3, "x")], "doc_id int, text string"), filters)
    assert [(r.lang_pred, r.lang_score > 0) for r in short.orderBy("doc_id").collect()][:2] == [("en", True), ("de", True)]

    net = train_byte_network(frame.where("doc_id % 4 > 0"), label_col="value", epochs=15)
    scored = score_quality(frame.where("doc_id % 4 = 0"), net).collect()
    assert np.mean([(r.quality_score >= 0.5) == (r.value == "1") for r in scored]) > 0.9


def test_pipeline_keeps_short_texts_and_unknown_words(spark):
    texts = sentences(40, 3) + ["Re.", "A.", "x", "Qzxv", "12", "", None]
    frame = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in known_languages(spark, frame, "").collect()} == set(range(44))


def test_decoding_in_small_parts_joins_rows_and_characters(monkeypatch):
    table = pieces.load_pieces(tokenizer_file("piece_bpe_32k.model"))
    texts = ["", "中文没有空格 é 😀", None, "", "a river  stone", "😀" * 20, ""]
    ids = pieces.encode(table, pa.array(texts))
    for size in (1, 2, 7, 1000):
        monkeypatch.setattr(pieces, "TOKENS_AT_ONCE", size)
        assert pieces.decode(table, ids).to_pylist() == [t or "" for t in texts]


def test_labelled_sample_takes_each_known_id_once(docs, rows):
    labels = docs.sparkSession.createDataFrame(
        [(i, i % 2) for i in range(10, 40)] + [(10, 1), (11, None), (12, 7), (None, 1), (9999, 0)], "doc_id long, quality int")
    got = {(r.doc_id, r.text, r.quality) for r in labelled_sample(docs.union(docs.where("doc_id = 20")), labels).collect()}
    assert got == {(i, rows[i][1], 1 if i == 10 else i % 2) for i in range(10, 40)}
    assert 0 < labelled_sample(docs, labels, sample_rows=10).count() < 25
    assert labelled_sample(docs, labels.where("doc_id < 0")).count() == 0


def unit_vectors(count: int) -> np.ndarray:
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(count, 16))
    vectors[count // 2:] = vectors[:count - count // 2] + 0.05 * draw.normal(size=(count - count // 2, 16))
    vectors[-3:] = vectors[0]
    return vectors


def vector_rows(spark, vectors):
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")


def test_near_vectors_equal_brute_force(spark):
    vectors = unit_vectors(300)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = units @ units.T >= 0.9
    got = {r.vec_id: r for r in link_near_vectors(vector_rows(spark, vectors), cell_rows=20, block_rows=30).collect()}
    assert len(got) == 304 and [got[i].n_links for i in range(300)] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(1000, 1004))


def test_near_vectors_count_a_link_for_both_when_one_finds_it(spark):
    draw = np.random.default_rng(4)
    one = draw.normal(size=(300, 16))
    both = np.concatenate([one, one + 0.35 * draw.normal(size=one.shape)])
    units = both / np.linalg.norm(both, axis=1)[:, None]
    near = units @ units.T >= 0.9
    alone = [i for i in range(300) if near[i].sum() == near[i + 300].sum() == 2 and near[i, i + 300]]
    got = {r.vec_id: r.n_links for r in link_near_vectors(vector_rows(spark, both), cell_rows=2, recall=0.5).collect()}
    assert 0 < sum(got[i] for i in alone) and all(got[i] == got[i + 300] for i in alone)


def test_crowds_of_visitors_are_cut_into_blocks(spark):
    members = spark.range(10).selectExpr("id AS point", "7L AS cell")
    visitors = spark.range(2000).selectExpr("id AS point", "7L AS cell")
    met = meetings(members, visitors, visitors.groupBy("cell").count().withColumnRenamed("count", "n"), 100).toPandas()
    assert met.groupby(["cell", "held", "asked"]).size().max() < 200
    assert len(met[met.asks]) == 2000 and (met[~met.asks].groupby("asked").size() == 10).all()


def test_neighbours_reach_the_recall_of_brute_force(spark):
    vectors = unit_vectors(400)
    rows = nearest_neighbours(vector_rows(spark, vectors), lambda i: i % 20 == 0, k=5).collect()
    found = 0
    for query in range(0, 400, 20):
        score = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(400), -score)).tolist() if i != query][:5]
        found += len(set(best) & {r.vec_id for r in rows if r.query_id == query})
    assert len(rows) == 100 and found >= 90


@pytest.mark.parametrize("longest", [1.0, 1e6])
def test_joins_of_neighbours_find_what_small_leaves_miss(spark, longest):
    vectors = np.random.default_rng(6).normal(size=(1200, 8))
    vectors[7] *= longest
    rows = nearest_neighbours(vector_rows(spark, vectors[:1000]), lambda i: i % 20 == 0, k=10, leaf_rows=16).collect()
    found = 0
    for query in range(0, 1000, 20):
        score = vectors[:1000] @ vectors[query]
        best = [i for i in np.lexsort((np.arange(1000), -score)).tolist() if i != query][:10]
        found += len(set(best) & {r.vec_id for r in rows if r.query_id == query})
    assert len(rows) == 500 and found >= 450


def test_equal_vectors_and_mixed_lengths(spark):
    schema = "vec_id long, embedding array<double>"
    equal = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(30)], schema)
    rows = nearest_neighbours(equal, lambda i: i % 20 == 0, k=3).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in rows) == [
        (0, 1, 1, 5.0), (0, 2, 2, 5.0), (0, 3, 3, 5.0), (20, 1, 0, 5.0), (20, 2, 1, 5.0), (20, 3, 2, 5.0)]
    mixed = equal.union(spark.createDataFrame([(99, [1.0, 2.0, 3.0])], schema))
    for search in (link_near_vectors, lambda df: nearest_neighbours(df, lambda i: i % 20 == 0)):
        with pytest.raises(ValueError, match="different lengths"):
            search(mixed)


def coded_points(spark, vectors):
    codes = as_binary(vectors.astype(np.float16)).to_pylist()
    return spark.createDataFrame(list(enumerate(codes)), "id long, code binary")


def test_leaves_are_compared_whole_at_any_partition_count(spark):
    vectors = unit_vectors(200)[:, :8]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = start_leaves(coded_points(spark, vectors), 200, 8, 1, 4096, 5, 3).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    score = vectors.astype(np.float16).astype(np.float32) @ vectors.astype(np.float16).astype(np.float32).T
    np.fill_diagonal(score, -np.inf)
    assert len(rows) == 200
    for r in rows:
        assert np.allclose(sorted(r.scores), np.sort(score[r.id])[-5:], atol=1e-4)


def test_search_goes_on_until_nothing_better_is_found(spark):
    points = coded_points(spark, np.arange(1, 10)[:, None])
    chain = spark.createDataFrame([(i, [j for j in (i - 1, i + 1) if 0 <= j < 9], [1.0] * (1 + (0 < i < 8))) for i in range(9)],
                                  "id long, ids array<long>, scores array<float>")
    (found,) = search_graph(points, chain, points.where("id = 0")).collect()
    assert found.ids[0] == 8


def test_merged_lists_mark_only_entries_that_better_them(spark):
    lists = "id long, ids array<long>, scores array<float>"
    known = spark.createDataFrame([(1, [10, 11], [3.0, 2.0]), (2, [10], [1.0])], lists)
    found = spark.createDataFrame([(1, [10, 9], [3.0, 2.0]), (1, [12], [2.5]), (2, [4, 5], [0.5, 0.1]), (3, [], [])], lists)
    merged = {r.id: (r.ids, r.added) for r in keep_best(known, found, 2).collect()}
    assert merged == {1: ([10, 12], [False, True]), 2: ([10, 4], [False, True]), 3: ([], [])}
    tied = {r.id: (r.ids, r.added) for r in keep_best(known, found.where("array_contains(ids, 9)"), 2).collect()}
    assert tied[1] == ([10, 9], [False, False])


def test_no_queries_have_no_neighbours(spark):
    assert nearest_neighbours(vector_rows(spark, unit_vectors(30)), lambda i: i < 0).isEmpty()


def test_secrets_are_found_and_masked(spark):
    # made-up keys and look-alikes
    key = [f"{zlib.crc32(bytes([i])):08x}" * 2 + f"{zlib.crc32(bytes([i, 1])):08x}" for i in range(60)]
    texts = [f'the lamp token = "{k}" of bread' for k in key] + [f"mail to user{k}@example.com today" for k in key]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id int, text string")
    masked = mask_secrets(find_secrets(frame, train_secret_model(label_findings(frame), frame))).orderBy("doc_id").collect()
    assert {r.text for r in masked[:60]} == {'the lamp token = "[secret]" of bread'}
    assert [r.text for r in masked[60:]] == [*texts[60:], None, ""]


def test_secrets_inside_of_urls_are_found(spark):
    # made-up keys, passwords and hosts
    key = [f"{zlib.crc32(bytes([i])):08x}" * 2 + f"{zlib.crc32(bytes([i, 1])):08x}" for i in range(60)]
    texts = [f'the lamp password = "{k}" of bread' for k in key] + [f"mail to user{k}@example.com today" for k in key]
    texts += [f"see https://host.org/river/{i} there" for i in range(20)]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    model = train_secret_model(label_findings(frame), frame)
    asked = [(1, f"go https://host.org/x?page=2&token={key[3]}&b=1 now"), (2, f"db postgres://lamp:{key[4]}@host/base"),
             (3, "see https://host.org/river/stone here")]
    masked = mask_secrets(find_secrets(spark.createDataFrame(asked, "doc_id int, text string"), model)).orderBy("doc_id").collect()
    assert [r.text for r in masked] == ["go https://host.org/x?page=2&token=[secret]&b=1 now", "db postgres://lamp:[secret]@host/base",
                                        asked[2][1]]


def test_main_text_leaves_asides_out(spark):
    page = ("<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class='cookie-notice'>Accept</div><article>"
            "<h1>A &amp; B</h1><p>First\n <b>bold</b><br>line<p>Second<div class=comments><p>Nice!</p></div></article><footer>F</footer>")
    plain = "<body><div class=top>Same words</div><div class=text><p>Story {}</p></div>"
    pages = [(0, "http://a.org/1", page), (1, None, None), (2, "http://b.org", "")]
    pages += [(10 + i, f"http://c.org/{i}", plain.format(i)) for i in range(8)]
    frame = spark.createDataFrame(pages, "page_id int, url string, html string")
    got = {r.page_id: r.main_text for r in extract_main_text(frame).collect()}
    assert got[0] == "A & B\n\nFirst bold line\n\nSecond" and got[1] == got[2] == ""
    assert [got[10 + i] for i in range(8)] == [f"Story {i}" for i in range(8)]


def test_main_text_leaves_repeated_parts_of_articles_out(spark):
    page = ("<body class='no-sidebar'><div class='page has-comments'><article><div class=box><p>Tell your friends</p></div>"
            "<p>Story <b>number</b> {}</p><div class=comments><p>Nice {}!</p></div></article></div><p>Since {}</p>")
    pages = [(i, f"http://a.org/{i}", page.format(i, i, i)) for i in range(8)]
    pages += [(10 + i, f"http://b.org/{i}", "<article><p>Copied story</p></article>") for i in range(8)]
    frame = spark.createDataFrame(pages, "page_id int, url string, html string")
    got = {r.page_id: r.main_text for r in extract_main_text(frame).collect()}
    assert got == {i: f"Story number {i}" for i in range(8)} | {10 + i: "Copied story" for i in range(8)}


def test_main_text_keeps_own_texts_on_repeated_paths(spark):
    page = ("<article><p>Story {0} of the town</p><h2>{1}</h2><p>In short, {0}</p><h2>Share</h2><div class=box><p>Tell your friends</p></div>"
            "<p class='social-history'>Guilds of {0}</p><section id=related-work><p>Others wrote about {0}</p></section>"
            "<ul class='related-stories'><li><a href=/x>Read {0} next</a></ul></article>")
    heads = [f"Own heading {i}" if i < 5 else "Summary" for i in range(60)]
    frame = spark.createDataFrame([(i, f"http://a.org/{i}", page.format(i, h)) for i, h in enumerate(heads)], "page_id int, url string, html string")
    got = {r.page_id: r.main_text for r in extract_main_text(frame).collect()}
    for i, head in enumerate(heads):
        assert got[i] == f"Story {i} of the town\n\n{head}\n\nIn short, {i}\n\nGuilds of {i}\n\nOthers wrote about {i}"


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for frame in (pack_examples(none, tokenizer_file("byte_bpe_50k.json")), remove_repeated_passages(none),
                  group_near_duplicates(none), link_near_vectors(vectors), nearest_neighbours(vectors, lambda i: i % 20 == 0),
                  identify_language(none, train_language_filters(none))):
        assert frame.count() == 0


def test_a_tokenizer_keeps_the_ids_of_as_many_words_as_asked():
    path = tokenizer_file("byte_bpe_50k.json")
    first, second = (pa.array([" ".join(f"{start}{i}" for i in range(200))]) for start in "ab")  # made-up words
    ids = []
    for cached_chunks, encoded_again in ((100, True), (1000, False)):
        tokenizer = packing.ChunkTokenizer(path)
        tokenizer.cached_chunks = cached_chunks
        tokenizer.encode(first)
        ids.append(tokenizer.encode(second)[0].tolist())
        calls, encode = [], tokenizer._encode
        tokenizer._encode = lambda texts, calls=calls, encode=encode: calls.append(texts) or encode(texts)
        assert tokenizer.encode(second)[0].tolist() == ids[0] and bool(calls) == encoded_again
    assert ids[0] == ids[1]

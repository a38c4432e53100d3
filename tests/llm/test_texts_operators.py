"""Operators on documents: odd rows, empty tables and clashing columns, and results against plain Python."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from brute import components, fingerprint, kept_after_repeats, measures
from tokenizers import Tokenizer

from canopy.llm import bpe, language_id, packing, quality_trees, simhash, suffix_dedup, token_counts, weak_supervision

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, _ranges string"
BYTE_RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def invented_texts():
    """Made-up prose, copies, near copies, damaged text, null, empty and very long texts."""
    rng = random.Random(5)
    sound = {"en": "the and of tion wh er in st", "fr": "le éau que oire è des un ç"}
    out = []
    for k in range(60):
        lang = "en" if k % 2 else "fr"
        out.append((lang, " ".join("".join(rng.choices(sound[lang].split(), k=rng.randint(1, 3))) for _ in range(rng.randint(1, 90))) + "."))
    shared = out[3][1] + " " + out[5][1]
    out += [("en", shared), ("en", shared), ("en", shared + " once more"), ("en", "x " + shared.upper()), ("fr", "a" * 500), ("fr", "ab " * 400)]
    out += [(None, None), ("en", ""), ("en", " \n\t"), ("en", "12 34 !!"), ("fr", "é\n" * 300), ("en", "of the\n" * 30), ("en", (shared + "\n") * 40), ("en", "\0 <|endoftext|> a  b")]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, lang, None if k % 3 else "s", None, "clash", "clash") for k, (lang, t) in enumerate(invented_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_repeats_are_cut_as_by_brute_force(docs, texts):
    got = {k: tuple(r)[1:] for k, r in by_id(suffix_dedup.removal_report(docs)).items()}
    assert got == kept_after_repeats(texts.items(), 100)


def test_large_groups_give_the_same_ranges_window_by_window(spark):
    """Made-up texts around one passage; every group is over the limit in one of the runs."""
    rng = random.Random(8)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(130))
    around = lambda: "".join(rng.choice("abcdefgh ") for _ in range(rng.randint(0, 90)))
    own = [(k, around() + passage + around() + (passage if k % 7 == 0 else "")) for k in range(80)] + [(80, "a" * 400), (81, "a" * 300), (82, None)]
    rows = spark.createDataFrame(own, "doc_id bigint, text string").repartition(5)

    def windows(group_bytes):
        found = suffix_dedup.repeated_ranges(rows, 100, group_bytes).collect()
        return {(r["doc_id"], s["start"] + k) for r in found for s in r["ranges"] for k in range(s["n"])}

    seen, want = set(), set()
    for doc, text in own:
        for k in range(len(text or "") - 99):
            want |= {(doc, k)} if text[k : k + 100] in seen else set()
            seen.add(text[k : k + 100])
    assert windows(suffix_dedup.GROUP_BYTES) == windows(0) == want


def test_segments_around_one_passage_spread_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k) for k in settings}
    segments = spark.range(40_000).selectExpr("if(id % 2 = 0, 7, -id) anchor", "xxhash64(id) content", "id doc_id", "0L start", "1 n", "false known")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = suffix_dedup.undecided_segments(segments, 100, 1000).selectExpr("*", "spark_partition_id() task").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found) == 20_000
    assert {(r["anchor"], r["later"], r["large"]) for r in found} == {(7, False, True)}
    assert len({r["task"] for r in found}) > 3


def test_cut_documents_keep_their_columns_and_repeated_rows_stay(docs, texts):
    twice = docs.where("doc_id = 60").unionByName(docs.where("doc_id in (60, 61)"))
    left = suffix_dedup.remove_repeats(twice)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == [(60, texts[60]), (60, texts[60]), (61, "")]


def test_suffix_arrays_of_few_letters():
    rng = random.Random(1)
    for _ in range(100):
        length, letters = rng.choice([5, 9, 20]), rng.choice([b"ab", b"a", bytes([0, 1, 255])])
        base = bytes(rng.choice(letters) for _ in range(200))
        parts = [base[a : a + length + rng.randint(0, 50)] for a in (rng.randint(0, 120) for _ in range(rng.randint(1, 6)))]
        seen = set()
        for part, flags in zip(parts, suffix_dedup.repeated_windows(parts, length), strict=True):
            for k, flag in enumerate(flags):
                window = part[k : k + length]
                assert flag == (window in seen)
                seen.add(window)


@pytest.mark.parametrize("max_node", [simhash.MAX_NODE, 1])
def test_fingerprints_and_their_components(docs, texts, max_node):
    got = by_id(simhash.near_duplicates(docs, max_node=max_node))
    codes = {k: fingerprint(t) for k, t in texts.items()}
    assert {k: int(r["fingerprint"], 16) for k, r in got.items()} == codes
    assert {k: r["component_id"] for k, r in got.items()} == components(codes, lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 2)


def test_trie_join_finds_all_close_codes(spark):
    rng = random.Random(3)
    codes = {rng.getrandbits(64) for _ in range(40)}
    codes |= {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in list(codes) * 3} | {0, (1 << 64) - 1, 1 << 63}
    rows = {k: c for k, c in enumerate(sorted(codes))}
    table = spark.createDataFrame([(k, c - (1 << 64) if c >> 63 else c) for k, c in rows.items()], "node bigint, code bigint")
    want = components(rows, lambda a, b: (rows[a] ^ rows[b]).bit_count() <= 2)
    for max_node in (simhash.MAX_NODE, 2):
        links = {(r["u"], r["v"]) for r in simhash.fingerprint_links(table, max_node=max_node).collect()}
        assert components(rows, lambda a, b, links=links: (a, b) in links) == want


def test_packed_pieces_cover_every_document_without_padding(docs, texts):
    tokenizer = Tokenizer.from_file(BYTE_RANKS.replace(".tiktoken", ".json"))
    ids = {k: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for k, t in texts.items()}
    rows = packing.pack_documents(docs, BYTE_RANKS).collect()
    for key, place, whole in (("doc_id", "start", {k: len(v) for k, v in ids.items()}), ("sequence_id", "offset", None)):
        groups = {}
        for r in rows:
            groups.setdefault(r[key], []).append((r[place], r["length"]))
        for name, parts in groups.items():
            at = 0
            for start, n in sorted(parts):
                assert start == at
                at += n
            assert at == whole[name] if whole else at <= 2048 and at & (at - 1) == 0
        assert not whole or groups.keys() == whole.keys()
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]].tobytes())


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    order = points[np.argsort(packing.hilbert_keys(points, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_encoding_equals_the_library(docs, texts):
    tokenizer = Tokenizer.from_file(WORD_FILE)
    for key, r in by_id(bpe.encode_documents(docs, WORD_FILE)).items():
        ids = tokenizer.encode(texts[key] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(r)[1:] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_pieces_of_unsplit_text_join_exactly():
    rng = random.Random(2)
    for name in (WORD_FILE, BYTE_RANKS.replace(".tiktoken", ".json")):
        tokenizer = bpe.load(name)
        for letters in ("abc", "thera'sndl", "!'s#&", "é日本a", "a", "01a"):
            text = "".join(rng.choices(letters, k=500)) + "<|endoftext|>" + "".join(rng.choices(letters, k=90))
            assert bpe.encode_unsplit(tokenizer, text, 16) == tokenizer.encode(text, add_special_tokens=False).ids


def test_measures_and_verdicts_of_rules(docs, texts):
    got = by_id(weak_supervision.judge_quality(docs))
    for key, r in got.items():
        want = measures(texts[key])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r["base_failed"] and r["kept"])


def test_languages_are_told_apart_in_held_out_texts(spark, docs, texts):
    model = language_id.fit_language_model(docs)
    got = by_id(language_id.identify_language(docs, model))
    for key, (lang, text) in enumerate(invented_texts()):
        if not any(c.isalpha() for c in text or ""):
            assert (got[key]["lang_pred"], got[key]["score"]) == ("und", 0.0)
        elif key < 60:
            assert got[key]["lang_pred"] == lang


def test_trees_learn_a_rule_of_two_statistics():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 5))
    y = ((x[:, 1] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    model = quality_trees.fit_trees(x[:2000], y[:2000])
    assert ((model.scores(x[2000:]) >= 0.5) == y[2000:]).mean() > 0.97
    assert quality_trees.fit_trees(x[:0], y[:0]).scores(x[:2]).tolist() == [0.5, 0.5]


def test_damaged_texts_are_rejected_and_columns_kept(spark, docs):
    labels = docs.selectExpr("doc_id", "cast(doc_id < 60 as int) quality")
    kept = quality_trees.keep_good_documents(docs, quality_trees.fit_quality(docs, labels))
    assert kept.columns == docs.columns
    assert kept.where("doc_id < 60").count() >= 55


def test_token_files_cut_anywhere(spark, scratch):
    rng = random.Random(4)
    want = set()
    for name in ("a", "b", "empty"):
        lengths = [] if name == "empty" else [rng.choice([0, 1, 5, 40]) for _ in range(30)]
        flat = [t for n in lengths for t in [*[7] * n, 9]] + [8] * (3 if name == "b" else 0)
        np.array(flat, "<u2").tofile(f"{scratch}/{name}.bin")
        start = 0
        for n in lengths:
            want.add((f"{name}.bin", start, n, True))
            start += n + 1
        if name == "b":
            want.add(("b.bin", start, 3, False))
    blocks = token_counts.read_token_files(spark, scratch, block_tokens=11)
    got = token_counts.count_document_tokens(blocks, end_id=9).collect()
    assert {(os.path.basename(r["file"]), r["start"], r["n_tokens"], r["ended"]) for r in got} == want
    assert len(got) == len(want)


def test_token_files_above_two_gigabytes(spark, scratch):
    """A made-up file of zeros, stored sparsely, with three end ids."""
    size, ends = (1 << 31) + 6, [5, 1 << 29, (1 << 30) + 1]
    with open(f"{scratch}/large file%.bin", "wb") as out:
        out.truncate(size)
        for end in ends:
            out.seek(2 * end)
            out.write(b"\x09\x00")
    got = token_counts.count_document_tokens(token_counts.read_token_files(spark, scratch), end_id=9).collect()
    starts = [0, *(e + 1 for e in ends)]
    want = [(s, e - s, True) for s, e in zip(starts, ends, strict=False)] + [(starts[-1], size // 2 - starts[-1], False)]
    assert sorted(tuple(r)[1:] for r in got) == want


def test_token_files_that_only_spark_can_open(spark, scratch):
    def refuse(uri):
        raise OSError(uri)

    np.array([7, 7, 9, 7, 9], "<u2").tofile(f"{scratch}/a.bin")
    blocks = token_counts.read_token_files(spark, scratch, block_tokens=2, open_file=refuse)
    got = token_counts.count_document_tokens(blocks, end_id=9).collect()
    assert sorted(tuple(r)[1:] for r in got) == [(0, 2, True), (3, 1, True)]


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id < 0")
    model = language_id.fit_language_model(none)
    trees = quality_trees.fit_quality(none, docs.selectExpr("doc_id", "1 quality"))
    results = [
        suffix_dedup.removal_report(none),
        simhash.near_duplicates(none),
        simhash.keep_one_of_each(none),
        packing.pack_documents(none, BYTE_RANKS),
        bpe.encode_documents(none, WORD_FILE),
        weak_supervision.judge_quality(none),
        language_id.identify_language(none, model),
        quality_trees.score_quality(none, trees),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert {r["lang_pred"] for r in language_id.identify_language(docs, model).collect()} == {"und"}

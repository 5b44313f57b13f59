"""Text corpus operators against brute force, exact round trips and held-out accuracy.

The documents are made up for the tests: random words, with copies, shared passages, nulls,
empty and repeated rows.
"""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tilecat.llm import (components, licenses, mixing, neighbours, passages, pieces, quality, repetition, simhash,
                         token_counts, token_files)
from tilecat.llm.texts import tokenizer_file

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [words(rng, rng.choice([5, 60, 150, 400])) for _ in range(60)]
    shared = words(rng, 70)
    texts += [f"{words(rng, 30)} {shared} {words(rng, 20)}" for _ in range(12)]
    texts += [texts[3], texts[3], texts[61], texts[3] + " more", None, None, "", " \n ", "one", "x " * 3000, "é ß 漢字 ﬁ①"]
    out = [(i * 3 % 101, t, "en", rng.choice(["a", "b", "é", None]), len(t or "")) for i, t in enumerate(texts)]
    return out + [out[5], out[61], (None, texts[3], None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_repeated_passages_match_brute_force(documents, rows):
    first = {}
    for i, text, *_ in rows:
        w = (text or "").split()
        for j in range(len(w) - 49):
            if i is not None:
                first[tuple(w[j:j + 50])] = min(i, first.get(tuple(w[j:j + 50]), i))
    want = []
    for i, text, *_ in rows:
        w = (text or "").split()
        gone = {p for j in range(len(w) - 49) if i is not None and first[tuple(w[j:j + 50])] < i for p in range(j, j + 50)}
        want.append((str(i), len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone) if gone else text))
    clashing = documents.withColumns({c: F.lit("old") for c in ("n_words", "_places", "_id", "mark", "text_hash", "shard")})
    got = [(str(r.doc_id), r.n_words, r.n_removed, r.text) for r in passages.remove_repeats(clashing).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(x[2] for x in got)


def test_automata_are_the_source_of_repeated_places(documents, monkeypatch):
    assert passages.repeated_places(documents, 30).where("places IS NOT NULL").count() > 0
    # phrases that occur nowhere: what the naming step knows must not be enough
    monkeypatch.setattr(passages, "_phrase_words", lambda batches: (
        pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["no such phrase"])], names=["phrase", "phrase_words"])
        for _ in batches))
    assert passages.repeated_places(documents, 30).where("places IS NOT NULL").count() == 0


def test_near_duplicates_match_pairwise_comparison(spark):
    rng = np.random.default_rng(3)
    bits = [int(x) for x in rng.integers(0, 1 << 62, 40)]
    for _ in range(200):  # chains and clouds of close fingerprints
        near = bits[rng.integers(len(bits))]
        for bit in rng.choice(63, rng.integers(1, 4), replace=False):
            near ^= 1 << int(bit)
        bits.append(near)
    links = simhash.close_fingerprints(spark.createDataFrame([(b,) for b in set(bits)], "bits long"))
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    own = sorted(set(bits))
    group = {b: b for b in own}
    for _ in own:
        group = {b: min(group[c] for c in own if (b ^ c).bit_count() <= 2) for b in own}
    assert {b: got.get(b, b) for b in own} == group


def test_copies_share_a_group_and_keep_other_columns(documents, rows, nothing):
    got = simhash.near_duplicates(documents.withColumn("bits", F.lit("own"))).collect()
    assert {r.bits for r in got} == {"own"}
    assert len(got) == len(rows)
    by_text = {}
    for i, text, *_ in rows:
        if i is not None:
            by_text[text or ""] = min(i, by_text.get(text or "", i))
    blank = min(i for i, t, *_ in rows if not (t or "").split())
    texts = {r[0]: r[1] or "" for r in rows}
    for r in got:
        if r.doc_id is not None:
            assert r.component_id <= (by_text[texts[r.doc_id]] if texts[r.doc_id].split() else blank)
    assert {r.fingerprint for r in got if r.doc_id == blank} == {"0" * 16}
    assert simhash.near_duplicates(nothing).count() == 0


def test_mix_reaches_its_targets(spark, documents, nothing):
    sizes = mixing.sizes_of(documents)
    got = mixing.apply_mix(sizes, mixing.plan_mix(sizes)).collect()
    total = sum(r["size"] for r in got)
    assert abs(sum({r.target for r in got}) - 1.5 * total) < 1e-3 * total
    for target in {r.target for r in got}:
        mine = [r for r in got if r.target == target]
        assert target <= 2 * mine[0].source_size + 1e-6 and abs(sum(r.taken for r in mine) - target) <= 0.05 * target
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in got)
    mixed = mixing.mix_sources(documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(r.copies for r in got)
    assert mixing.mix_sources(nothing).count() == 0


def test_mix_parts_rows_of_one_id_and_size(spark):
    rows = [(None, f"one two three {i}", None, "a" if i % 3 else "b", None) for i in range(900)]
    sizes = mixing.sizes_of(spark.createDataFrame(rows, COLUMNS))
    totals = mixing.apply_mix(sizes, mixing.plan_mix(sizes)).groupBy("target").agg(F.sum("taken").alias("taken")).collect()
    assert len(totals) == 2 and all(abs(r.taken - r.target) <= 0.02 * r.target for r in totals)


def _with_settings(model: bytes, field: int, settings: bytes) -> bytes:
    """A model with some settings replaced: later fields of a message win."""
    size, length = len(settings), b""
    while size > 127:
        length, size = length + bytes([size & 127 | 128]), size >> 7
    return model + bytes([field << 3 | 2]) + length + bytes([size]) + settings


def test_character_map_matches_the_library():
    from sentencepiece import SentencePieceNormalizer

    plain = tokenizer_file("piece_bpe_32k.model", None)
    mapped = _with_settings(plain, 3, SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec())
    squeezed = _with_settings(mapped, 3, b"\x20\x01")
    models = [plain, mapped, squeezed, _with_settings(squeezed, 2, b"\xc0\x01\x01"), _with_settings(plain, 3, b"\x18\x00")]
    rng = random.Random(7)
    for own in map(pieces.PieceCodec, models):
        for _ in range(600):
            text = "".join(rng.choice([*" ab\u3000é ﬁ①Ǻé漢🙂▁\t\x01ｱﾞ", "  ", "the "]) for _ in range(rng.randint(0, 20)))
            normal, origin = own.map.normalise(text)
            want, came_from = own.model.normalize(text, with_offsets=True)
            assert normal == want and origin[:len(normal)] == list(came_from)[:len(normal)]
            ids, ends = (np.frombuffer(x, np.uint32) for x in own.encode(text))
            assert ids.tolist() == own.model.encode(text, add_bos=True, add_eos=True)
            assert len(ends) == len(ids) and (np.diff(ends.astype(int)) >= 0).all()
    ids, ends = (np.frombuffer(x, np.uint32) for x in pieces.PieceCodec(mapped).encode("ﬁ ①"))
    assert ends[-1] == len("ﬁ ①".encode()) and set(ends.tolist()) <= {0, 3, 4, 7}


def test_pieces_match_the_library_and_cover_the_source(documents, rows):
    model = tokenizer_file("piece_bpe_32k.model", None)
    own = pieces.codec(model)
    for text in {r[1] or "" for r in rows} | {"  a   b ", "a\n\tb ", "▁x ▁", "🙂 <s> </s>"}:
        ids, ends = (np.frombuffer(x, np.uint32) for x in own.encode(text))
        assert ids.tolist() == own.model.encode(text, add_bos=True, add_eos=True)
        assert len(ends) == len(ids) and ends[-1] == len(text.encode()) and (np.diff(ends.astype(int)) >= 0).all()
    back = pieces.decode_pieces(pieces.encode_pieces(documents, model), model).collect()
    assert all(r.decoded_text == own.model.decode(own.model.encode(r.text or "")) for r in back) and len(back) == len(rows)


def test_token_files_round_trip(documents, rows, nothing):
    tokenizer = tokenizer_file("word_bpe_49k.json", None)
    whole = token_files.word_encoder(tokenizer).whole
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    manifest = token_files.write_token_files(documents, f"{folder}/a", tokenizer)
    got = sorted(((r.start, r.doc_id, np.frombuffer(r.ids, np.uint32).tolist())
                  for r in token_files.read_token_files(manifest).collect()), key=lambda r: r[0])
    assert [r[1] for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    at = 0
    for start, _, ids in got:
        assert start == at and ids[-1] == 1
        at += len(ids)
    want = sorted(whole.encode(t or "", add_special_tokens=False).ids + [1] for _, t, *_ in rows)
    assert sorted(r[2] for r in got) == want
    some = token_files.read_token_files(manifest, [3, 9]).collect()
    assert {r.doc_id for r in some} == {3, 9} and all((r.start, r.doc_id) in {x[:2] for x in got} for r in some)
    with open(manifest.first().path.removeprefix("file:"), "r+b") as f:
        f.seek(12)
        f.write(b"damage")
    with pytest.raises(Exception, match="(?i)damaged|zstd|decompress"):
        token_files.read_token_files(manifest).collect()
    assert token_files.read_token_files(token_files.write_token_files(nothing, f"{folder}/b", tokenizer)).count() == 0


def test_word_encoder_equals_whole_text_encoding():
    encoder = token_files.word_encoder(tokenizer_file("word_bpe_49k.json", None))
    rng = random.Random(2)
    for _ in range(1500):
        text = "".join(rng.choice(" aBÉ'sLl.,!*$_`~[\n漢́<|>é🙂ſµªΣİ\u0085") for _ in range(rng.randint(0, 25)))
        assert np.frombuffer(encoder.encode(text.encode()), np.uint32).tolist() == encoder.whole.encode(
            text, add_special_tokens=False).ids


def test_long_white_space_is_counted_like_any_other():
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", None)
    encode = token_counts.byte_encoding(ranks).encode_ordinary
    for text in ("a" + " " * 20000 + "b c", "\n" * 15000, "x \t" + "\t " * 9000 + "\n12", " " * 12000 + "é" + " " * 12000):
        assert token_counts.token_count(text, ranks) == len(encode(text))
    assert token_counts.token_count("a" + " " * 2_000_000 + "b", ranks) == 2_000_001


def test_token_totals_follow_signed_changes(spark, documents):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", None)

    def commit(batch, changes):
        return token_counts.commit_batch(token_counts.token_delta(changes, ranks, "v1"), store, batch)

    def totals():
        return {(r.source, r.lang): (r.n_documents, r.n_tokens) for r in token_counts.token_totals(spark, store).collect()}

    assert totals() == {}
    assert commit("load/1", documents.withColumn("sign", F.lit(1)))
    loaded = totals()
    assert not commit("load/1", documents.withColumn("sign", F.lit(1))) and totals() == loaded
    change = spark.createDataFrame([("new", "en", None, 1, 10), ("new", "en", None, -1, 10), ("new", "en", None, 1, 7),
                                    ("new", "en", "zz", None, None)], "source string, lang string, text string, sign int, n_tokens long")
    assert commit("revise", change) and totals() == loaded | {("new", "en"): (1, 7)}
    assert commit("undo", documents.withColumn("sign", F.lit(-1))) and totals() == {("new", "en"): (1, 7)}


def test_repetition_counts_match_brute_force():
    rng = random.Random(8)
    for _ in range(300):
        w = [rng.choice("abc" if rng.random() < 0.5 else "abcdefghijklmnop") for _ in range(rng.randint(0, 60))]
        if rng.random() < 0.5:
            w += w[5:30]
        n = len(w)
        longest = [max([0] + [next((k for k in range(n) if max(i, j) + k >= n or w[i + k] != w[j + k]), 0)
                              for j in range(n) if j != i]) for i in range(n)]
        windows = [tuple(w[i:i + 8]) for i in range(n - 7)]
        twice = {p for i, x in enumerate(windows) if windows.count(x) > 1 for p in range(i, i + 8)}
        got = dict(zip(repetition.COUNTS, repetition.measure(" ".join(w).encode())))
        assert (got["n_words"], got["n_repeat_words"], got["longest_run"]) == (n, len(twice), max(longest, default=0))


def test_repetition_lines_and_symbols(spark):
    df = spark.createDataFrame([(1, "a|é\n\na|é\n \n #b\n#b"), (2, None)], "doc_id long, text string")
    first, empty = repetition.repetition_rules(df).orderBy("doc_id").collect()
    assert (first.word_chars, first.n_symbols, first.n_dup_lines, first.base_failed, first.kept) == (10, 4, 1, True, False)
    assert (empty.n_words, empty.longest_run, empty.kept) == (0, 0, False)


def test_licenses_are_found_whole_and_changed(spark):
    notice = licenses.NOTICES["isc"].replace("any purpose", "every purpose").upper()
    texts = ["See the MIT  License, the mit-license.", f"intro words {notice} end", "cc BY by the way gnu general public", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r for r in licenses.scan_licenses(df).orderBy("doc_id").collect()]
    assert [(p.label, p.first_word) for p in got[0].phrases] == [("mit", 2), ("mit", 5)]
    assert [n.label for n in got[1].notices] == ["isc"] and got[1].notices[0].share > 0.8 and not got[1].phrases
    assert [(p.label, p.first_word) for p in got[2].phrases] == [("cc-by", 0)] and not got[2].notices
    assert (got[3].n_words, got[3].phrases, got[3].notices) == (0, [], [])


def test_related_licenses_are_told_apart(spark):
    made = {label: f"some words before {text} and after" for label, text in licenses.NOTICES.items()}
    df = spark.createDataFrame(list(made.items()), "doc_id string, text string")
    for r in licenses.scan_licenses(df).collect():
        assert [n.label for n in r.notices] == [r.doc_id] and r.notices[0].share == 1


def test_a_repeated_run_counts_once():
    words = "one two three four five x a b c d e y one two three four five z one two three four five".split()
    automaton = licenses.TemplateAutomaton({}, {"n": " ".join(words)})
    assert automaton.notices(automaton.scan([w.encode() for w in words[:5]])[1]) == []
    assert automaton.notices(automaton.scan([w.encode() for w in words])[1]) == [("n", 0, len(words), 1.0)]


def test_poor_texts_are_not_good_without_good_examples():
    features = [np.array([i % 7, 10 + i % 2], np.int32) for i in range(200)]
    model = quality.fit_grades(features, np.array([i % 2 for i in range(200)]))
    assert len(model.thresholds) == 2 and all(model.above(f)[-1] < 0.5 for f in features)


def test_phrases_match_brute_force():
    automaton = licenses.TemplateAutomaton({"a b": "x", "b a b": "y", "b": "z"}, {"n": "a b a b b a c a b"})
    rng = random.Random(4)
    for _ in range(500):
        w = [rng.choice([b"a", b"b", b"c", b"q"]) for _ in range(rng.randint(0, 20))]
        want = [(t, i) for t, p in enumerate(automaton.templates[:3]) for i in range(len(w)) if w[i:i + len(p)] == p]
        assert sorted(automaton.scan(w)[0]) == sorted(want)


def test_grades_on_held_out_texts(spark):
    rng = random.Random(6)
    bad = ["grump", "snarl", "growl"]  # made-up harmful words

    def text(grade):
        w = words(rng, rng.randint(30, 200)).split()
        if grade == 0:
            w[3:3] = rng.sample(bad, 2)
        return " ".join(x + "###" if grade == 1 else x for x in w)

    grades = [rng.choice([0, 1, 2, 2]) for _ in range(900)]
    df = spark.createDataFrame([(i, text(g), g) for i, g in enumerate(grades)], "doc_id long, text string, grade int")
    model = quality.fit_on_documents(df, df.where("doc_id < 600").select("doc_id", "grade"))
    assert (np.diff(model.thresholds) > 0).all()
    tested = quality.grade_documents(df.where("doc_id >= 600"), model).collect()
    assert np.mean([r.kept == (r.grade == 2) for r in tested]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert quality.grade_documents(odd, model).count() == 2
    assert quality.fit_on_documents(df, df.where("false").select("doc_id", "grade")) is None
    assert all(r.kept for r in quality.grade_documents(odd, None).collect())


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(9)
    points = rng.normal(size=(1500, 12)).astype(np.float32).astype(float)
    points[200:700] = points[100]  # a third of all rows are one vector
    table = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2100, [0.0] * 12), (2200, [float("nan")] * 12), (2300, [None] * 12), (None, [1.0] * 12), table[7]]
    vectors = neighbours.usable(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>"))
    index, pivots = neighbours.build_index(vectors)
    got = {}
    for r in neighbours.search_index(index, pivots, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 1500, 100))
    hits = []
    for q, found in got.items():
        distance = np.sqrt(((points - points[q]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(1500), distance)).tolist() if i != q][:10]
        assert all(abs(distance[i] - s) < 1e-12 for i, s in found) and len(found) == 10
        hits.append(len({i for i, _ in found} & set(want)) / 10)
    assert np.mean(hits) >= 0.9 and [i for i, _ in got[100]] == list(range(200, 210))

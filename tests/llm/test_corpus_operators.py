"""Corpus operators against brute force on small invented texts, with odd rows among them."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from landlens.llm import (chunk_dedup, decontamination, graph, language, packing, personal_data, quality,
                          repeat_removal, run_index, secret_scan, simhash, texts, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n: int, seed: int) -> str:
    own = random.Random(seed)
    return " ".join(own.choice("the of and river stone über café light under seven maps to in".split()) + str(own.randrange(9)) * (own.random() < 0.1) for _ in range(n))


BASE = words(120, 1)
TEXTS = [BASE, BASE, BASE.replace("river", "delta", 1), words(30, 2) + " " + BASE[100:450] + " " + words(30, 3),
         "Same line here\nSame line here\n\n" * 20, "x", "", None, "ab" * 300, words(3000, 4), "!!! " * 60]
#: Repeated rows, a row without doc_id, and columns whose names clash with results.
ROWS = [(i, t, "en", 1) for i, t in enumerate(TEXTS)] + [(0, BASE, "en", 1), (None, BASE, None, None)]
SCHEMA = "doc_id long, text string, lang string, n_words long"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_longest_matches_by_brute_force():
    for seed in range(60):
        own = np.random.default_rng(seed)
        parts = [own.integers(0, 3, own.integers(0, 25)).astype(np.uint8) for _ in range(4)] + [np.zeros(9, np.uint8)]
        found, offsets = run_index.longest_matches(parts)
        places = [(i, p) for i, part in enumerate(parts) for p in range(len(part))]
        for i, p in places:
            a = bytes(parts[i][p:])
            best = max(len(os.path.commonprefix([a, bytes(parts[j][q:])])) for j, q in places if (i, p) != (j, q))
            assert found[offsets[i] + p] == best


@pytest.mark.parametrize("index_rows", [repeat_removal.INDEX_ROWS, 1])
def test_repeats_are_removed_to_the_byte(spark, docs, empty, index_rows):
    length = 200
    all_bytes = [(t or "").encode() for _, t, *_ in ROWS]
    seen = Counter(b[i:i + length] for b in all_bytes for i in range(len(b) - length + 1))
    expected = []
    for (doc_id, *_), b in zip(ROWS, all_bytes):
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(b, gone) if not g)
        expected.append((str(doc_id), len(b), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    found = repeat_removal.remove_repeats(spark, docs, length, index_rows).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(expected)
    assert repeat_removal.remove_repeats(spark, empty).count() == 0


def test_chunks_resist_insertions(spark, docs, empty):
    rows = {r["doc_id"]: r for r in chunk_dedup.remove_repeated_chunks(docs).collect() if r["doc_id"] is not None}
    assert len(chunk_dedup.remove_repeated_chunks(docs).collect()) == len(ROWS)
    assert rows[1]["n_removed"] > 0.8 * rows[1]["n_bytes"]
    assert rows[2]["n_removed"] > 0.5 * rows[2]["n_bytes"]
    assert rows[3]["n_removed"] > 0 and rows[6]["n_bytes"] == rows[7]["n_bytes"] == 0
    for r in rows.values():
        assert len(r["kept"]) == r["n_bytes"] - r["n_removed"]
        assert hashlib.sha256(r["kept"]).hexdigest() == r["kept_sha256"]
    assert chunk_dedup.remove_repeated_chunks(empty).count() == 0


@pytest.mark.parametrize("passage_bytes", [1, chunk_dedup.PASSAGE_BYTES])
def test_repeated_passages_by_brute_force(docs, passage_bytes):
    """Chunks of every different document in order; runs of those seen before go if they are long enough."""
    distinct = sorted({(i, t) for i, t, *_ in ROWS}, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, expected = set(), {}
    for doc_id, text in distinct:
        own = (text or "").encode()
        cuts = chunk_dedup.cut_points(np.frombuffer(own, np.uint8), np.array([0, len(own)]))[0]
        gone = bytearray(len(own))
        for a, b in zip([0, *cuts], cuts):
            if b - a >= chunk_dedup.HASH_BYTES:
                gone[a:b] = (b"\1" if own[a:b] in seen else b"\0") * (b - a)
                seen.add(own[a:b])
        for run in re.finditer(b"\1+", gone):
            if len(run[0]) < passage_bytes:
                gone[run.start():run.end()] = bytes(len(run[0]))
        kept = bytes(c for c, g in zip(own, gone) if not g)
        expected[doc_id] = (len(own), sum(gone), len(re.findall(b"\1+", gone)), kept)
    found = chunk_dedup.remove_repeated_chunks(docs, passage_bytes=passage_bytes).collect()
    assert len(found) == len(ROWS)
    for r in found:
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == expected[r["doc_id"]]


def test_packing_is_a_round_trip_without_padding(spark, docs, empty):
    path = packing.word_tokenizer()
    coded = Tokenizer.from_file(path)
    ids = [np.array(coded.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for _, t, *_ in ROWS]
    pieces = packing.pack_documents(spark, docs, path, window=256, shard_texts=4).collect()
    by_doc = {i: x for (i, *_), x in zip(ROWS, ids)}
    assert sum(r["length"] for r in pieces) == sum(map(len, ids))
    for r in pieces:
        own = by_doc[r["doc_id"]]
        assert r["doc_tokens"] == len(own)
        assert zlib.crc32(own[r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
    sequences: dict[int, list] = {}
    for r in pieces:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    assert packing.pack_documents(spark, empty, path).count() == 0


def test_ids_by_words_look_up_each_different_word_once():
    # Invented words.
    path, looked_up = packing.word_tokenizer(), []

    class Counted(packing._WordIds):
        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    own, parts = random.Random(5), ["é", "È", "e\u0301", "ß", "ñ", "×", "÷", "ª", "µ", "İ", "Σ", "\u212a", "\u2019", "'s", "'", "ab", "Cd",
                                    "7", ",", "!", "<", "=", "\u0338", " ", " ", "\n", "\t", "\u00a0", "\u0085", "漢", "\x1c", "\0"]
    found = ["".join(own.choices(parts, k=own.randrange(30))) for _ in range(3000)] + [
        "", "", " ", "maps, maps\tMaps \v\f\rmaps! " * 500, ""]
    coded = Tokenizer.from_file(path)
    for held in (found, [""], ["é"], ["", ""], found[:50] + ["é,<|endoftext|>a,É <|EndOfText|>"]):
        data = [t.encode() for t in held]
        offsets = np.concatenate(([0], np.cumsum([len(t) for t in data], dtype=np.int64)))
        looked_up.clear()
        ids = Counted(path)(np.frombuffer(b"".join(data), np.uint8), offsets)
        assert [i.tolist() for i in ids] == [coded.encode(t, add_special_tokens=False).ids + [1] for t in held]
        assert len(looked_up) == len(set(looked_up))


def test_related_texts_are_packed_together_across_many_shards(spark):
    own = random.Random(3)
    # Invented words; the ten texts of a subject share some that no other subject has.
    subjects = [["".join(own.choices("abcdefghijklmnoprstuvw", k=7)) for _ in range(12)] for _ in range(60)]
    rows = [(10 * s + i, " ".join(own.sample(subject, 9) + words(20, 10 * s + i).split()))
            for s, subject in enumerate(subjects) for i in range(10)]
    rows += [(i, "the very same text") for i in range(1000, 1100)]
    own.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.pack_documents(spark, df, packing.word_tokenizer(), window=256, shard_texts=12).collect()
    held: dict[int, set] = {}
    for r in pieces:
        held.setdefault(r["sequence_id"], set()).add(r["doc_id"])
    shards = Counter(i for i, _ in {(k >> 32, d) for k, v in held.items() for d in v})
    assert len(shards) > 40 and max(shards.values()) <= 30
    together = {d for v in held.values() for d in v if d < 1000 and any(d != e and d // 10 == e // 10 for e in v)}
    assert len(together) > 0.6 * 600


def test_quality_measures(docs, empty):
    references = quality.language_references(docs)
    found = quality.quality_verdicts(docs, references).collect()
    assert len(found) == len(ROWS)
    for r in found:
        text = next(t for i, t, *_ in ROWS if i == r["doc_id"]) or ""
        own = WORD.findall(text)
        windows = Counter(tuple(own[i:i + 8]) for i in range(len(own) - 7))
        hit = {j for i in range(len(own) - 7) if windows[tuple(own[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert tuple(r)[1:7] == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)),
                                 len(lines) - len(set(lines)), len(hit), len(own) < 20 or 100 * len(hit) > 30 * len(own))
        assert not (r["kept"] and r["base_failed"])
    assert quality.keep_good_documents(docs).columns == docs.columns
    assert quality.keep_good_documents(empty).count() == 0


def test_long_texts_of_non_words_are_dropped(spark):
    own = random.Random(5)
    common = {lang: x.split() for lang, x in quality.COMMON_WORDS.items()}

    def text(n, share, lang="en"):
        # Invented words of random letters, with some common ones among them.
        return " ".join(own.choice(common[lang]) if own.random() < share else
                        "".join(own.choices("aeinorstlhd", k=own.randrange(4, 9))) for _ in range(n))

    rows = [(i, text(own.randrange(100, 900), 0.3, lang), lang) for i in range(80) for lang in [("en", "de")[i % 2]]]
    rows += [(100, text(150, 0), "en"), (101, text(3000, 0.02), "de"), (102, text(400, 0), None),
             (103, text(400, 0), "fi"), (104, text(60, 0), "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in quality.keep_good_documents(df).collect()}
    assert kept == {*range(80), 103, 104}
    found = quality.quality_verdicts(df, quality.language_references(df)).where("kept").collect()
    assert {r["doc_id"] for r in found} == kept


def test_archives_are_read_back(spark, tmp_dir):
    pages = [(3, "u", "<p>é</p>"), (1, "u\nv", "<p>é</p>"), (1, "u", "<p>é</p>"), (2, None, None), (5, "u", ""),
             (None, "u", "<p>é</p>"), (7, "u", "z" * 5000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(df, f"file:{tmp_dir}/warc", frame_bytes=2000)
    first = {"<p>é</p>": 1, "": 2, "z" * 5000: 7}
    expected = []
    for page_id, _, html in pages:
        body = (html or "").encode()
        other = page_id != first[html or ""]
        expected.append((str(page_id), len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                         "revisit" if other else "response", first[html or ""] if other else None))
    found = warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(str((str(r[0]), *r[1:])) for r in found.collect()) == sorted(map(str, expected))
    assert warc.fetch_payloads(index.where("page_id = 7")).first()["payload"] == b"z" * 5000
    assert warc.read_archives(warc.write_archives(df.limit(0), f"file:{tmp_dir}/none")).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = {r[0]: r[1] for r in graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 90, 90: 90, 95: 90}


@pytest.mark.parametrize("crowd", [simhash.CROWD, 1])
def test_all_fingerprints_within_reach_are_linked(spark, crowd):
    own = random.Random(9)
    values = [own.getrandbits(64) for _ in range(40)]
    for _ in range(200):
        v = own.choice(values)
        for bit in own.sample(range(64), own.randrange(1, 5)):
            v ^= 1 << bit
        values.append(v)
    values = sorted({v - (v >> 63 << 64) for v in values})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp long"), crowd=crowd)
    parent = {v: v for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3:
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    expected = {v: top(v) for v in values if sum(top(w) == top(v) for w in values) > 1}
    assert {r[0]: r[1] for r in graph.connected_components(links).collect()} == expected


def test_near_duplicates(spark, docs, empty):
    found = simhash.near_duplicates(spark, docs).collect()
    rows = {r["doc_id"]: r for r in found}
    assert len(found) == len(ROWS)
    own = WORD.findall(BASE)
    hashes = [xxhash.xxh64_intdigest(" ".join(own[i:i + 3]).lower(), 42) for i in range(len(own) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert rows[0]["fingerprint"] == rows[None]["fingerprint"] == f"{bits:016x}"
    assert [rows[i]["component_id"] for i in (0, 1, None, 6, 7)] == [0, 0, 0, 6, 6]
    assert simhash.near_duplicates(spark, empty).count() == 0


def test_languages_are_told_apart(spark, empty):
    vocabulary = {"en": "the of and with house water", "de": "der und nicht schön haus wasser"}
    rows = [(i, " ".join(random.Random(i).choices(vocabulary[lang].split(), k=30)), lang)
            for i in range(120) for lang in [("en", "de")[i % 2]]]
    model = language.train_language_model(spark.createDataFrame(rows[:80], "doc_id long, text string, lang string"))
    assert (model.weights == 0).mean() > 0.5
    odd = [(900, None, "en"), (901, "12 34 !", "en"), (902, "", "de")]
    found = language.identify_language(spark.createDataFrame(rows[80:] + odd, "doc_id long, text string, lang string"), model)
    found = {r["doc_id"]: r for r in found.collect()}
    assert all(found[i]["lang_pred"] == lang and 0 <= found[i]["score"] <= 1 for i, _, lang in rows[80:])
    assert {found[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}
    assert language.identify_language(empty, language.train_language_model(empty)).count() == 0


def test_language_does_not_depend_on_other_rows(spark):
    vocabulary = {"en": "the of with house", "de": "der und nicht ich", "fr": "avec les dans maison"}
    rows = [(i, " ".join(random.Random(i).choices(vocabulary[lang].split(), k=20)), lang)
            for i in range(120) for lang in [("en", "de", "fr")[i % 3]]]
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    short = ["es", "e", "é x", "the house", "und"]
    found = set()
    for before in ("the", "ich", "avec", "", None, "  12"):
        own = [(2 * i + k, t) for i, s in enumerate(short) for k, t in enumerate((before, s))]
        got = language.identify_language(spark.createDataFrame(own, "doc_id long, text string").coalesce(1), model)
        found.add(tuple(tuple(r)[1:] for r in got.orderBy("doc_id").collect() if r["doc_id"] % 2))
    assert len(found) == 1


def test_language_sample_is_bounded_without_ids(spark):
    rows = [(None, words(12, i), "en") for i in range(300)] + [(7, "the same text", "en")] * 300
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    idf = np.ones(language.BUCKETS, np.float32)
    assert len(language._training_rows(df, idf, 40)) == 40
    assert len(language._training_rows(df, idf, 1000)) == len({t for _, t, _ in rows})


def test_personal_data(spark, empty):
    # Invented numbers and addresses.
    full = "Call +1 (743) 555-3824 now, mail a.b@mail.example.com. é 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111."
    rows = [(i, f"{words(5, i)} {full} {words(5, i + 1)}", "en") for i in range(30)] + [(99, None, "en"), (98, "@ + 1", "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(df, personal_data.train_personal_data_model(df)).collect()}
    assert tuple(found[0])[1:5] == (1, 1, 1, 1) and found[98]["spans"] == found[99]["spans"] == ""
    text = rows[0][1]
    spans = {k: text[int(a):int(b)] for k, a, b in (s.split(":") for s in found[0]["spans"].split(",")) if k != "ip"}
    assert spans == {"phone": "+1 (743) 555-3824", "email": "a.b@mail.example.com", "card": "4111 1111 1111 1111"}
    assert "<PHONE> now, mail <EMAIL>. é <IP> or" in found[0]["redacted"] and found[99]["redacted"] is None
    assert personal_data.redact_documents(df).columns == df.columns
    assert personal_data.find_personal_data(empty, personal_data.train_personal_data_model(empty)).count() == 0


def test_long_numbers_and_very_long_texts(spark):
    # Invented numbers and credentials.
    zeros = "0" * 5000
    rows = [(0, f"{zeros}1.2.3.4 {'9' * 5000}.1.1.1"), (1, zeros), (2, "pay 4111 1111 1111 1111 token=abc123 x1y2z3 " * 40_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal_data.PersonalDataModel(np.zeros((personal_data.FEATURES, 5)), np.zeros((2, 5, 5)))
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(df, model).collect()}
    assert [found[i]["n_ip"] for i in range(3)] == [1, 0, 0] and found[2]["n_card"] == 40_000
    network = secret_scan.train_secret_network(df)
    assert secret_scan.find_secrets(df, network).where("doc_id = 2").first()["n_assign"] == 40_000


def test_base_patterns_are_those_of_plain_expressions():
    own, parts = random.Random(8), ["1", "23", "0", "255", ".", " ", "-", "+", "(", ")", "@", "a.b", "é", "4111111111111111",
                                    "token", "API_key", '"', "=", ":", "AKIA", "A1B2C3D4E5F6G7H8", "deadbeef", "secret1", "\n"]
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda t: re.sub("[^0-9]", "", t)
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m[0])) <= 15),
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                   lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    for _ in range(4000):
        text = "".join(own.choices(own.sample(parts, 6), k=own.randrange(30)))
        data = text.encode()
        where = np.array([0, len(data)])
        found = personal_data.find_patterns(data) + secret_scan.find_patterns(np.frombuffer(data, np.uint8), where, [data])[0]
        expected = [(kind, *(len(text[:e].encode()) for e in m.span())) for kind, (pattern, good) in plain.items()
                    for m in re.finditer(pattern, text) if good(m)]
        assert sorted(found) == sorted(expected), text


def test_every_partial_repeat_of_a_number_is_found(spark):
    # Invented numbers.
    full = [f"+1 (743) 555-{own.randrange(1000, 9999)}" for own in map(random.Random, range(60))]
    rows = [(i, f"{words(9, i)} call {x} now {words(9, i + 1)} {i} of {i + 40}") for i, x in enumerate(full)]
    repeats = " ".join(f"{words(6, i)} 555-3824" for i in range(50))
    rows += [(100, f"call +1 (743) 555-3824 now {repeats}"), (101, f"{repeats} call +1 (743) 555-3824 now")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(df, personal_data.train_personal_data_model(df)).where("doc_id >= 100")
    for r in found.collect():
        assert r["n_phone"] == 1 and len(r["spans"].split(",")) == 51 and "3824" not in r["redacted"]


def test_secrets(spark, empty):
    # Invented credentials.
    def key(seed):
        return hashlib.sha256(str(seed).encode()).hexdigest()[:40]

    rows = [(i, f'{words(40, i)} é token = "{key(i)}" {words(40, i + 1)}') for i in range(60)]
    rows += [(90, None), (91, "AKIA" + "A1" * 8 + " AKIA12 passwd:abc PassWord: abcdef")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in secret_scan.find_secrets(df, secret_scan.train_secret_network(df)).collect()}
    assert tuple(found[0])[1:4] == (1, 0, 1) and tuple(found[91])[1:4] == (1, 1, 0) and found[90]["spans"] == ""
    start = rows[0][1].index("token")
    assert found[0]["base_sha256"] == hashlib.sha256(
        f"assign:{start}:{start + 49},hex:{start + 9}:{start + 49}".encode()).hexdigest()
    assert secret_scan.find_secrets(empty, secret_scan.train_secret_network(empty)).count() == 0


def test_secrets_that_no_pattern_matches_are_found_in_any_order(spark):
    # Invented credentials.
    def key(seed):
        return "".join(random.Random(seed).choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz23456789", k=28))

    rows = [(i, f'{words(30, i)} api_key = "{key(i)}" {words(30, i + 1)} {i}') for i in range(400)]
    planted = [(1000 + i, f'{words(30, i)} api_key is "{key(9000 + i)}" {words(30, i + 5)}') for i in range(40)]
    results = []
    for seed in (1, 2):
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows + planted, "doc_id long, text string").repartition(3 * seed)
        found = secret_scan.find_secrets(df, secret_scan.train_secret_network(df)).collect()
        results.append(sorted((r["doc_id"], r["spans"]) for r in found))
        assert sum("learned" in s for i, s in results[-1] if i >= 1000) >= 20
        # About six other candidates a text, such as river3: few of them are taken for secrets.
        assert sum("learned" in s for i, s in results[-1] if i < 1000) < 400 * 6 * 0.03
    assert results[0] == results[1]


def test_the_secrets_network_learns_from_every_example(spark):
    # Invented credentials.
    rows = [(i, f"{words(20, i)} token={hashlib.sha256(str(i).encode()).hexdigest()[:20]}Z {words(5, i)} item-{i:06} {words(9, i)}")
            for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    examples = secret_scan._examples(df)
    count = dict(examples.groupBy("secret").count().collect())
    assert count[1] == 6000 and count[0] >= 6000
    shares = secret_scan._shares(examples, count, 1000).collect()
    held = {(r["seen"][i * secret_scan.LENGTH:(i + 1) * secret_scan.LENGTH], s) for r in shares for i, s in enumerate(r["secret"])}
    assert held == {(r["seen"], r["secret"]) for r in examples.collect()}
    assert max(len(r["secret"]) for r in shares) < 2500 and min(sum(r["secret"]) for r in shares) > 300
    network = secret_scan.train_secret_network(df, passes=2, share=3000)
    found = secret_scan.find_secrets(df.limit(500), network).collect()
    assert sum("learned" in r["spans"] for r in found) < 25 and min(r["least_score"] for r in found) > 0.05


@pytest.mark.parametrize("broadcast_windows", [decontamination.BROADCAST_WINDOWS, 0])
def test_benchmark_passages(spark, docs, empty, broadcast_windows):
    items = [(1, " ".join(BASE.split()[20:40]).upper().replace("Ü", "ü").replace("É", "é")), (2, "Seven maps"),
             (3, None), (4, "?!"), (1, "Seven maps")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    separate = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        return separate.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {(tuple(w[i:i + min(10, len(w))]), str(item)) for item, t in items if (w := split(t))
               for i in range(len(w) - min(10, len(w)) + 1)}
    expected = []
    for doc_id, text, *_ in ROWS:
        own = split(text)
        at = [(i, len(w), item) for w, item in windows for i in range(len(own)) if tuple(own[i:i + len(w)]) == w]
        hit = {j for i, n, _ in at for j in range(i, i + n)}
        found = sorted({item for *_, item in at})
        expected.append((str(doc_id), len(own), len(hit), len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), bool(hit)))
    rows = decontamination.contamination(docs, benchmark, broadcast_windows=broadcast_windows).collect()
    assert sorted((str(r[0]), *r[1:]) for r in rows) == sorted(expected)
    assert any(r["n_hit"] >= 20 for r in rows)
    assert decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontamination.contamination(empty, benchmark).count() == 0


def test_listed_documents_are_left_out(spark, docs):
    ids = spark.createDataFrame([(0,), (None,)], "id long")
    assert texts.without_documents(spark, docs, ids).count() == len(ROWS) - 2

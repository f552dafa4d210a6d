"""Corpus operators against brute force on small tables with odd rows. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import uuid
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quitanda.llm import bpe, candidates, grammar, identity, languages, lines, near_copies, packing, passages, quality, shards

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, part string, removed int"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choice("abcdeéü") for _ in range(rnd.randint(1, 6))) for _ in range(400)]
    passage = " ".join(rnd.choices(vocabulary, k=40))
    out = {}
    for i in range(60):
        lines_ = [" ".join(rnd.choices(vocabulary, k=rnd.randint(1, 30))) for _ in range(rnd.randint(1, 6))]
        out[i * 3] = "\n".join(lines_ + [passage] * (i % 4 == 0))
    base = out[0].split(" ")
    for i in range(12):  # near copies, and copies in other spacing
        changed = list(base)
        changed[i] = "changed"
        out[1000 + i] = " ".join(changed)
        out[2000 + i] = "\t ".join(base) + " " * i
    out |= {-5: None, 5000: "", 5001: " \n\t ", 5002: "one", 5003: "word " * 70, 5004: "Two two", 5005: "!!! 123", 5006: "x" * 9000 + " y\n" * 3000}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(d, t, ["en", "de", None][d % 3], "clash", None) for d, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies(docs, texts, empty):
    groups = defaultdict(list)
    for d, t in texts.items():
        groups["".join(WORD.findall(t or ""))].append((-len(t or ""), d))
    want = {d: (min(g)[1], len(g), digest(k)) for k, g in groups.items() for _, d in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in identity.keep_longest_copy(docs).collect()}
    assert got == want
    assert identity.keep_longest_copy(empty).count() == 0


def test_blocks_that_share_a_hash_keep_apart(docs):
    from pyspark.sql import functions as F

    fine = identity.text_identities(docs, 64).groupBy("n_blocks", "name").count().agg(F.count("*")).first()[0]
    poor = identity.text_identities(docs, 64, lambda c: F.pmod(F.xxhash64(c), F.lit(3))).groupBy("n_blocks", "name").count().agg(F.count("*")).first()[0]
    assert fine == poor


def test_shards_have_equal_bytes_and_keep_copies_together(docs, texts, empty):
    rows = shards.assign_shards(docs, 4).collect()
    slots, of_text = defaultdict(list), defaultdict(set)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        slots[r.shard].append(r.slot)
        of_text[texts[r.doc_id]].add(r.shard)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, of_text.values())) == 1
    assert shards.assign_shards(empty, 4).count() == 0


@pytest.mark.parametrize("large_part", [16, 1 << 20])
def test_bytes_of_shards_are_nearly_equal(spark, monkeypatch, large_part):
    monkeypatch.setattr(shards, "LARGE_PART", large_part)  # small groups go through buckets, or each group alone
    monkeypatch.setattr(shards, "BUCKETS", 64)
    rnd = random.Random(6)
    rows = [(k, f"{k} " + "x" * rnd.randint(0, 60)) for k in range(1500)] + [(2000 + k, "a copied text") for k in range(200)]
    loads = Counter()
    for r in shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect():
        loads[r.shard] += r.size
    assert len(loads) == 4 and sum(loads.values()) == sum(len(t) + 1 for _, t in rows)
    assert max(loads.values()) - min(loads.values()) < 0.05 * sum(loads.values()) / 4


def test_repeated_passages(docs, texts, empty):
    first, words = {}, {d: WORD.findall(t or "") for d, t in texts.items()}
    for d in sorted(words):
        for i in range(len(words[d]) - 19):
            first.setdefault(tuple(words[d][i : i + 20]), (d, i))
    want = {}
    for d, w in words.items():
        gone = {i + k for i in range(len(w) - 19) if first[tuple(w[i : i + 20])] != (d, i) for k in range(20)}
        want[d] = (" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in passages.remove_repeated_passages(docs, one_space=True).collect()}
    assert got == want
    assert passages.remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("block", [2, 5000])
def test_near_copies(docs, texts, empty, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    sets = {}
    for d, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[d] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert got == {d: (len(sets[d]), root[d]) for d in sets}
    assert near_copies.near_copies(empty).count() == 0


def test_members_that_remain_apart_meet_in_pairs_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 20)
    ids = spark.range(200).selectExpr("named_struct('doc', id, 'line', 0) AS id", "named_struct('doc', 0L, 'line', 0) AS component")
    found = spark.range(30).selectExpr("id", "0L AS component")
    blocks = defaultdict(set)
    for r in near_copies._still_apart(near_copies._in_blocks(ids), found).collect():
        blocks[r.block].add(r.id.doc)
    met = {(a, b) for members in blocks.values() for a in members for b in members}
    assert met >= {(a, b) for a in range(200) for b in range(200) if max(a, b) >= 30}
    assert max(map(len, blocks.values())) <= 4 * 20


def test_large_groups_of_similar_sets_are_linked_not_paired():
    rnd = np.random.default_rng(4)
    for n in (200, 900):  # fewer and more than a crowd
        base = np.sort(rnd.integers(0, 1 << 63, 300).astype(np.uint64))
        sets = [np.sort(np.append(np.delete(base, rnd.integers(300)), rnd.integers(0, 1 << 63, 3).astype(np.uint64))) for _ in range(n)]
        sent = candidates.send(np.concatenate(sets), np.arange(n + 1) * 302, np.arange(n), np.zeros(n, dtype=np.uint32), 75, 1)
        links = next(candidates._pairs(sent, 75))
        root = list(range(n))
        for a, b in zip(links["doc_a"].to_pylist(), links["doc_b"].to_pylist()):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root] if low != high else root
        assert set(root) == {0} and links.num_rows < 20 * n


@pytest.mark.parametrize("similar, size", [(85, 200), (75, 900)])
def test_thousands_of_unrelated_long_sets_are_not_linked(similar, size):
    rnd = np.random.default_rng(1)
    sets = [np.unique(rnd.integers(1, 25 * size, size)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) for _ in range(3000)]
    at = np.append(0, np.cumsum([len(x) for x in sets]))
    sent = candidates.send(np.concatenate([np.sort(x) for x in sets]), at, np.arange(3000), np.zeros(3000, dtype=np.uint32), similar, 1)
    assert next(candidates._pairs(sent, similar)).num_rows < 30


def test_similar_lines(docs, texts, empty):
    earlier, want = [], {}
    for d in sorted(texts):
        for n, line in enumerate((texts[d] or "").split("\n")):
            words = set(WORD.findall(line))
            if words:
                if any(100 * len(words & e) >= lines.SIMILAR * len(words | e) for e in earlier):
                    want.setdefault(d, []).append(n)
                earlier.append(words)
    assert {r.doc_id: r.found for r in lines.with_similar_lines(docs, "found").where("found is not null").collect()} == want
    left = lines.without_similar_lines(docs)
    assert left.columns == docs.columns
    d, gone = next(iter(want.items()))
    assert left.where(f"doc_id = {d}").first().text == "\n".join(x for n, x in enumerate(texts[d].split("\n")) if n not in gone)
    assert lines.with_similar_lines(empty, "found").count() == 0


def test_bpe_equals_the_library_and_decodes(docs, texts, empty):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in bpe.decode(bpe.encode(docs, path), path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(empty, path).count() == 0


def test_bpe_of_odd_characters():
    path = tokenizer("word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.BacktrackingEncoder(path)
    rnd = random.Random(2)
    for _ in range(300):
        word = "".join(chr(rnd.choice([rnd.randint(33, 0x24F), rnd.randint(0x250, 0xD7FF), rnd.randint(0x10000, 0x1FFFF)])) for _ in range(9))
        word = "".join(word.split())
        assert own.word(word) == library.encode(word, add_special_tokens=False).ids


def test_packing_is_gapless_and_tight(docs, texts, empty):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = {d: [*library.encode(t or "", add_special_tokens=False).ids, packing.END] for d, t in texts.items()}
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for d, found in pieces.items():
        assert sum(n for _, _, n in found) == len(ids[d]) and all(n == packing.CAPACITY for p, _, n in found if p)
    for found in sequences.values():
        end = 0
        for offset, n in sorted(found):
            assert offset == end
            end += n
        assert end <= packing.CAPACITY
    assert len(pieces) == len(texts) and len(sequences) <= 1.05 * sum(map(len, ids.values())) / packing.CAPACITY + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_token_files_round_trip_and_random_access(spark, docs, texts, tmp_dir):
    path, folder = tokenizer("word_bpe_49k.json"), os.path.join(tmp_dir, uuid.uuid4().hex)
    grammar.write_token_files(docs, path, folder, shard_tokens=500)
    library, start = Tokenizer.from_file(path), 0
    for r in sorted(grammar.read_token_files(spark, folder).collect()):
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, grammar.END]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    shard = max(spark.read.parquet(folder).collect(), key=lambda r: len(r.rules)).asDict()
    rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    whole = grammar.expand(np.frombuffer(shard["symbols"], "<u4"), rules, shard["first_rule"])
    assert len(rules) and len(whole) == shard["n_tokens"]
    assert grammar.tokens_between(shard, 17, 203).tolist() == whole[17:203].tolist()


def test_quality_counts_and_order_of_rules(docs, texts, empty):
    measures = {"dup": quality.duplicate_lines, "again": quality.repeated_words, "chars": quality.word_chars}
    for r in quality.judge(docs, measures=measures).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        full = [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        assert (r.dup, r["again"], r.chars) == (len(full) - len(set(full)), len(again), sum(map(len, words)))
        assert r.kept == (r.rejected_by is None) and not (r.kept and len(words) < quality.MIN_WORDS)
    kept = {name: {r.doc_id for r in quality.without_poor_documents(docs, dict(order)).collect()} for name, order in
            (("given", quality.RULES.items()), ("reversed", reversed(quality.RULES.items())))}
    assert kept["given"] == kept["reversed"]
    assert quality.judge(empty).count() == 0


def test_languages_word_by_word(spark):
    rnd = random.Random(1)
    speech = {"aa": ["lorem", "dolor", "amet", "elit", "tempor"], "bb": ["zwischen", "durch", "für", "wissen", "übung"]}
    texts = [" ".join(rnd.choices(speech[x], k=30)) for x in ("aa", "bb") * 60]
    model = languages.train(texts, ["aa", "bb"] * 60)
    odd = spark.createDataFrame([(1, "dolor amet elit"), (2, "durch wissen"), (3, None), (4, "12 !?"), (5, "语言"), (6, "")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in languages.predict(odd, model).collect()}
    assert got == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: got[5], 6: "und"} and got[5] in speech


def test_rows_given_twice_or_without_id_keep_one_text(spark):
    text, other = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    rows = [(7, text), (7, text), (None, other), (None, other), (None, None), (9, text + " end")]
    table = spark.createDataFrame([(d, t, None, None, 0) for d, t in rows], "doc_id long, text string, lang string, part string, n_chars long")
    left = Counter((r.doc_id, r.text) for r in lines.without_similar_lines(table).collect())
    assert left == Counter([(7, text), (7, ""), (None, other), (None, ""), (None, None), (9, "")])
    left = Counter((r.doc_id, r.n_removed) for r in passages.remove_repeated_passages(table).collect())
    assert left == Counter([(7, 0), (7, 30), (None, 0), (None, 30), (None, 0), (9, 30)])
    found = Counter((r.doc_id, r.component_id) for r in near_copies.near_copies(table).collect())
    assert found == Counter([(7, 7), (7, 7), (9, 7), (None, None), (None, None), (None, None)])
    for stage in (corpus_pipeline.near_copy_dedup, corpus_pipeline.passage_dedup):
        assert {(r.doc_id, r.text) for r in stage(spark, table, "").collect() if r.text and r.text != "end"} == {(7, text), (None, other)}


def test_lines_without_spaces_are_read_whole(spark):
    rnd = random.Random(3)
    letters = {"th": "กขคงจฉชซญด", "zh": "的一是不了人我在有他"}  # random letters, not real text
    texts = {x: ["".join(rnd.choices(letters[x], k=200)) for _ in range(60)] for x in letters}
    model = languages.train(texts["th"] + texts["zh"], ["th"] * 60 + ["zh"] * 60)
    text = texts["th"][0][:24] + texts["zh"][0][:120] + texts["th"][1][:24]
    found = languages.predict(spark.createDataFrame([(1, text), (2, "dolor " + texts["th"][2])], "doc_id long, text string"), model)
    got = {r.doc_id: (r.lang_pred, r.score) for r in found.collect()}
    assert got[1][0] == "zh" and 0.6 < got[1][1] < 0.85 and got[2][0] == "th"


def test_rare_languages_are_learned(spark):
    table = spark.range(30_000).selectExpr("IF(id % 3000 = 7, 'bb', 'aa') AS lang", "IF(id % 3000 = 7, 'durch wissen', 'dolor amet') AS text")
    assert languages.fit(table, most=200).labels == ["aa", "bb"]
    assert languages.fit(table.limit(0)).labels == [languages.UNKNOWN]


def test_pipeline_stages(spark, docs, empty, tmp_dir):
    for table in (docs.withColumnRenamed("removed", "n_chars"), empty.withColumnRenamed("removed", "n_chars")):
        for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
            columns, to = table.columns, os.path.join(tmp_dir, uuid.uuid4().hex)
            stage(spark, table, tmp_dir).write.parquet(to)
            table = spark.read.parquet(to)
            assert k == len(corpus_pipeline.STAGES) - 1 or table.columns == columns

"""Corpus operators against plain Python versions, on small made-up documents with odd rows."""

import base64
import collections
import gzip
import hashlib
import io
import itertools
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from farelens.llm import byte_pairs, chat, exact_copies, hash_ring, mixing, near_copies, quality, signature_tree, warc

SCHEMA = "doc_id long, text string, source string, score string, kept string, row string"


def made_up_texts(seed: int = 3) -> list[str | None]:
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(pick.choices(words, k=pick.randint(60, 400))) for _ in range(12)]
    near = []
    for text in base[:5]:
        for _ in range(6):
            parts = text.split(" ")
            for _ in range(pick.randint(0, 4)):
                parts[pick.randrange(len(parts))] = "changed"
            near.append(" ".join(parts))
    odd = [None, "", " ", "\n\t", "One", "one", "a\tb", "a b", "a  b", "é" * 5000, "x y " * 9000, "日本 語 😀", "x" * 8191 + " é"]
    return base + near + odd + odd[:6]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids run in order; two rows repeat an id, two have none.  Further columns clash with result names."""
    rows = [(i, text, [None, "a", "b", "b"][i % 4], "s", "k", "r") for i, text in enumerate(made_up_texts())]
    rows += [rows[1], (2, "another text for id 2", "a", "s", "k", "r"), (None, "One", None, "s", "k", "r"), (None, None, "c", "s", "k", "r")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("shelf_bits", [47, 2])  # 4 shelves: all are crowded
def test_exact_copies_match_grouping_by_text(docs, shelf_bits):
    got = exact_copies.label_exact_copies(docs, shelf_bits=shelf_bits).collect()
    texts = collections.defaultdict(list)
    for row in docs.collect():
        texts[re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "")].append(row.doc_id)
    want = collections.Counter()
    for text, ids in texts.items():
        keep = min((i for i in ids if i is not None), default=None)
        for doc_id in ids:
            want[doc_id, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()] += 1
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(texts)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_shards_are_full_and_few_rows_move(spark, docs):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text")).unionByName(docs.select("doc_id", "text"))
    before, after = (hash_ring.assign_shards(rows, shards).collect() for shards in (9, 10))
    places = collections.defaultdict(list)
    for row in before:
        places[row.shard].append(row.slot)
    sizes = [len(slots) for slots in places.values()]
    assert len(before) == rows.count() and len(sizes) == 9 and max(sizes) - min(sizes) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    home = {row.doc_id: row.shard for row in before if row.doc_id is not None and row.doc_id > 100}
    moved = [row for row in after if row.doc_id in home and home[row.doc_id] != row.shard]
    assert len(moved) < 0.35 * len(home)  # a tenth must move


def test_mix_meets_targets_and_repeats(docs):
    runs = [sorted(map(str, mixing.mix_sources(docs).drop("row_number").collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    rows = mixing.mix_sources(docs).collect()
    sources = {row.source: row for row in rows}
    assert sum(s.target for s in sources.values()) == pytest.approx(1.5 * sum(s.source_size for s in sources.values()))
    assert all(0 <= row.times <= 2 for row in rows) and len(rows) == docs.count()
    for name, source in sources.items():
        taken = sum(row.size * row.times for row in rows if row.source == name)
        assert abs(taken - source.target) <= max(row.size for row in rows if row.source == name)


def test_targets_share_the_excess_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 990)], "source string, source_size long")
    got = {row.source: row.target for row in mixing.source_targets(sizes).collect()}
    # a (weight 5) is full at 20; b (2), c (1) and null (5) share 4480; null is full at 1980; b and c share 2500
    assert got == pytest.approx({"a": 20, None: 1980, "b": 2500 * 2 / 3, "c": 2500 / 3})


def test_chat_texts_and_learned_spans_survive(spark):
    # made up for the test: texts that hold the template's own marks
    said = ["</s>[INST] ok [/INST]", "<|im_end|>", r"<\|im_end|> <\\s>", None, "", "a<", "|im_sep|>b", "[\\/INST] é😀"]
    turns = [(1, i, role, text) for i, (role, text) in enumerate(zip(itertools.cycle(["user", "assistant", "assistant", None]), said))]
    turns += [(1, 2, "assistant", said[2]), (None, None, "assistant", "alone")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {row.conv_id: row for row in chat.format_conversations(table).withColumn("read", chat.read_turns(F.col("formatted"))).collect()}
    want = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == 1)
    assert [(t.role, t.text) for t in rows[1].read] == [t[1:] for t in want]
    spans = [rows[1].formatted[s.start : s.start + s.length] for s in rows[1].loss_spans]
    assert len(spans) == sum(t[1] == "assistant" for t in want) and not any("<|" in s for s in spans)
    assert [t.text for t in rows[None].read] == ["alone"]


def test_byte_pairs_equal_the_tokenizer_library():
    coder = byte_pairs.BytePairs(byte_pairs.ranks_file())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=coder.ranks, special_tokens={})
    texts = [text or "" for text in made_up_texts()] + ["a" * 2000, "it's  \n\n done ", "<|endoftext|>", "\x00\x7f", "12345,678.9 ''s"]
    ids = coder.encode(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [library.encode_ordinary(text) for text in texts]
    assert [coder.decode(i).decode() for i in ids] == texts
    pieces = [text.encode() for text in texts if len(text.encode()) > 1]
    assert coder.merge(pieces[:9]) == [coder.merge_one(piece) for piece in pieces[:9]]


def test_quality_counts_and_verdict(spark, docs):
    assert quality.text_counts("a b c a b c d\n x \nx\n x \n\n".encode()) == (10, 10, 0, 1, 6)
    assert quality.text_counts("é# <b>".encode()) == (2, 5, 3, 0, 0)
    clean = [(i, " ".join(f"word{(i * 7 + j) % 90}" for j in range(80)), 1) for i in range(40)]
    junk = [(100 + i, " ".join(f"W{(i * 7 + j) % 90}$$%%" for j in range(80)), 0) for i in range(10)]
    table = spark.createDataFrame(clean + junk, "doc_id long, text string, quality int")
    verdict = {row.doc_id: row.kept for row in quality.judge_quality(table.drop("quality"), table.drop("text")).collect()}
    assert all(verdict[i] for i, *_ in clean) and not any(verdict[i] for i, *_ in junk)
    unlabelled = quality.judge_quality(docs, table.where("false")).collect()
    assert len(unlabelled) == docs.count() and {row.score for row in unlabelled} == {0.0}


def shingles(text: str | None, length: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


@pytest.mark.parametrize("slice_nodes", [2048, 3])
def test_near_copies_match_all_pairs(docs, slice_nodes):
    rows = [(row.doc_id, shingles(row.text, 4)) for row in docs.collect()]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        a, b = rows[i][1], rows[j][1]
        if a and b and 100 * len(a & b) >= 85 * len(a | b):
            group = [group[i] if g == group[j] else g for g in group]
    lowest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = collections.Counter((doc_id, len(s), lowest[g]) for (doc_id, s), g in zip(rows, group))
    got = near_copies.label_near_copies(docs, 4, 85, slice_nodes=slice_nodes).collect()
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_signature_tree_matches_all_pairs(monkeypatch):
    pick = np.random.default_rng(1)
    for trial in range(40):
        base = [pick.integers(0, 400, pick.integers(1, 60)) for _ in range(6)]
        sets = []
        for _ in range(pick.integers(1, 150)):
            tokens = base[pick.integers(6)].copy()
            tokens[pick.integers(0, len(tokens), pick.integers(0, 1 + len(tokens) // 5))] = pick.integers(0, 5000)
            sets.append(np.unique(tokens).astype(np.uint64))
        monkeypatch.setattr(signature_tree, "BITMAP_BYTES", (1 << 24, 16 * len(sets))[trial % 2])  # the second makes tokens share bits
        got, plain, group = signature_tree.similar_groups(sets, 85).tolist(), [set(s.tolist()) for s in sets], list(range(len(sets)))
        for i, j in itertools.combinations(range(len(sets)), 2):
            if 100 * len(plain[i] & plain[j]) >= 85 * len(plain[i] | plain[j]):
                group = [group[i] if g == group[j] else g for g in group]
        assert len(set(zip(got, group))) == len(set(got)) == len(set(group))


def test_archives_of_both_versions_become_warc(spark, tmp_path):
    # made-up captures; the second payload holds what looks like a record
    payloads = [b"<p>same</p>", b"x\r\n\r\nWARC/1.0\r\n\r\nhttp://b 1.1.1.1 20200101000000 text/html 3\nabc", b"<p>same</p>", b"", "é😀".encode()]
    names = {1: "URL IP-address Archive-date Content-type Archive-length",
             2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    (tmp_path / "arc").mkdir()
    for version in (1, 2):
        about = f"{version} 0 Test\n{names[version]}\n".encode()
        data = b"filedesc://t.arc 0.0.0.0 20200101000000 text/plain %d\n%s\n" % (len(about), about)
        for i, payload in enumerate(payloads):
            content = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + payload
            more = b"200 - - 0 t.arc " if version == 2 else b""
            data += b"http://h/%d%d 1.2.3.4 20200102030405 text/html %s%d\n%s\n" % (version, i, more, len(content), content)
        (tmp_path / "arc" / f"{version}.arc").write_bytes(gzip.compress(data) if version == 2 else data)
    warc.convert_archives(spark, f"file://{tmp_path}/arc", f"file://{tmp_path}/warc", prefer=F.col("target_uri"))
    rows = {row.target_uri: row for row in warc.read_warc(spark, f"file://{tmp_path}/warc").collect()}
    assert len(rows) == 10
    for uri, row in rows.items():
        payload = payloads[int(uri[-1])]
        last = max(f"http://h/{v}{i}" for v in (1, 2) for i, p in enumerate(payloads) if p == payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.payload_bytes, row.date, row.refers_to_uri) == (len(payload), "2020-01-02T03:04:05Z", None if uri == last else last)
        assert bytes(row.payload) == (payload if uri == last else b"") and row.record_type == ("response" if uri == last else "revisit")
    with pytest.raises(ValueError, match="ends"):
        list(warc.arc_records(io.BytesIO(b"http://a 1.1.1.1 20200101000000 text/html 9\nabc"), "cut.arc"))


def test_empty_tables_give_empty_results(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (exact_copies.label_exact_copies(empty), hash_ring.assign_shards(empty, 4), mixing.mix_sources(empty, labels),
                   quality.judge_quality(empty, labels), near_copies.label_near_copies(empty),
                   byte_pairs.encode_texts(empty, byte_pairs.ranks_file())):
        assert result.count() == 0


def test_pipeline_keeps_columns_and_one_of_each_copy(spark, docs, tmp_path):
    folder = os.path.join(tmp_path, "tables")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        table = stage(spark, table, folder)
        assert table.columns == docs.columns, name
    texts = [shingles(row.text, 5) for row in table.collect()]
    assert texts and not any(len(a & b) >= 0.8 * len(a | b) for a, b in itertools.combinations(texts, 2))
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.columns == ["doc_id", "n_tokens", "ids"] and encoded.where("n_tokens = 0").count() == 0


def test_stages_keep_clashing_columns_and_empty_tables(spark, tmp_path):
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    text = " ".join(f"word{k}" for k in range(90))
    rows = [(1, text, "a", 1, 2, "x", "y"), (None, text + " more", None, 3, 4, None, None), (2, None, "a", 5, 6, "x", "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int, copies int, document string, row string")
    for name, stage in corpus_pipeline.STAGES[:4]:
        for docs in (table, table.limit(0)):
            result = stage(spark, docs, str(tmp_path))
            assert result.columns == table.columns, name
            assert set(map(tuple, result.collect())) <= set(rows) and (docs is table or result.isEmpty())

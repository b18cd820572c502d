"""The training-data operators against plain versions of what they compute, on small rows.

All texts are made up for the tests; so are the insults and the benchmark items.
"""

import hashlib
import io
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from citypulse.llm import byte_bpe, hashing, language_id, toxicity
from citypulse.llm import near_duplicates as near
from citypulse.llm.chat_format import format_conversations
from citypulse.llm.common import map_arrow
from citypulse.llm import decontamination
from citypulse.llm.decontamination import drop_contaminated, find_contamination, remove_passages
from citypulse.llm.fingerprints import _sketches, containment, merge, similarity
from citypulse.llm.near_duplicates import drop_near_duplicates, near_duplicates
from citypulse.llm.page_archive import archived_pages, page_records
from citypulse.llm.sharding import extendible_shards, write_shards
from citypulse.llm.warc import read_warc, records, write_warc
from citypulse.session import new_run_dir

SCHEMA = "doc_id long, text string, score string"  # `score` clashes with names of results
WORDS = [a + b for a in ("ta", "ro", "mi", "ke", "su", "Lo", "né") for b in ("ri", "no", "va", "do", "sh", "ü")]


def lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(1, 90))) for _ in range(40)]
    for k in range(25):  # near copies: a few words of an earlier text are changed
        words = texts[k].split()
        for _ in range(draw.randint(1, 3)):
            words[draw.randrange(len(words))] = "changed%d" % k
        texts.append(" ".join(words))
    texts += [texts[3]] * 5 + [None, None, "", " \n", "one", "ONE", "x" * 3000, " ".join(WORDS * 400), "\0 a b"]
    out = [(i, t, "kept") for i, t in enumerate(texts)]
    return [*out, out[1], out[1], (None, texts[2], None)]


def test_word_hashes_equal_only_for_equal_words(rows):
    texts = [t for _, t, _ in rows]
    seen = {}
    for found in hashing.words(pa.array(texts)):
        got = [[found.hash[i] for i in range(a, b)] for a, b in zip(found.offsets[:-1], found.offsets[1:])]
        for text, hashes in zip(texts, got):
            assert len(spaced(text)) == len(hashes)
            assert all(seen.setdefault(w, h) == h for w, h in zip(spaced(text), hashes))
    assert len(set(seen.values())) == len(seen)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(spark, rows, size):
    def shingles(text):
        words = spaced(text)
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    texts = {i: shingles(t) for i, t, _ in rows if i is not None}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and 100 * len(texts[a] & texts[b]) >= 80 * len(texts[a] | texts[b]) > 0 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=size).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(texts[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    left = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=size)
    assert left.columns == ["doc_id", "text", "score"]
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted({i for i, g in group.items() if g == i})


@pytest.mark.parametrize("block", [2000, 50])
def test_groups_of_varied_copies_equal_brute_force(spark, monkeypatch, block):
    """Copies whose likeness is close to the limit: many likest partners are not linked."""
    monkeypatch.setattr(near, "BLOCK", block)
    monkeypatch.setattr(near, "BLOCK_SHINGLES", block * 120)
    draw = random.Random(3)
    texts = []
    for group in range(2):
        base = [f"w{group}x{k}" for k in range(120)]
        for copy in range(200):
            words = list(base)
            for at in draw.sample(range(120), draw.randint(5, 9)):
                words[at] = f"new{draw.randrange(3)}"
            texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 2]) for i in range(119)} for t in texts]
    component = list(range(len(texts)))
    for b, y in enumerate(sets):
        for a, x in enumerate(sets[:b]):
            if component[a] != component[b] and 5 * len(x & y) >= 4 * len(x | y):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert len(set(component)) > 4
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, shingle_words=2).collect()}
    assert [got[i] for i in range(len(texts))] == component


def test_texts_of_few_different_shingles_keep_their_likeness():
    texts = ["a" * 5000, "b" * 5000, "a" * 9000, "", None, "ab" * 3000, "a" * 5000 + "".join(WORDS)]
    a, b, longer, empty, null, other, mixed = _sketches(pa.array(texts, pa.string()))
    assert similarity(a, b) == similarity(a, empty) == similarity(b, other) == 0
    assert similarity(a, longer) == similarity(empty, null) == 1
    assert containment(a, longer) == containment(empty, a) == 1 and containment(mixed, a) < 0.1


def test_contamination_equals_brute_force(spark):
    draw = random.Random(2)
    item = [" ".join(draw.choices(WORDS, k=n)) for n in (30, 13, 5, 20)]
    texts = [item[0], "a b " + item[1].title() + " c", item[2] + " " + item[2], " ".join(item[3].split()[:12]),
             "x " * 600 + item[1], None, "", " ".join(item[0].split()[4:17]) + ", " + item[2]]
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = [(str(k), w[i:i + 13]) for k, t in enumerate(item) for w in [re.findall(word, lower(t))]
               for i in range(max(1, len(w) - 12))]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame([(k, t) for k, t in enumerate([*item, None, "!"])], "item_id long, text string")
    found = {r.doc_id: r for r in find_contamination(docs, items).collect()}
    clean = {r.doc_id: r.text for r in remove_passages(docs, items).collect()}
    for i, text in enumerate(texts):
        words, hit, names = re.findall(word, lower(text)), set(), set()
        for name, window in windows:
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    names.add(name)
        r = found[i]
        assert (r.n_words, r.n_hit, list(r["items"])) == (len(words), len(hit), sorted(names))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
        assert re.findall(word, lower(clean[i])) == [w for at, w in enumerate(words) if at not in hit]
        assert clean[i] == text or hit
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if not r.contaminated}
    assert find_contamination(docs, items.limit(0)).where("n_hit > 0").isEmpty()


def test_benchmark_in_several_blocks_gives_each_row_its_own_result(spark, monkeypatch):
    items = spark.createDataFrame([("p", "one two three"), ("q", "three four"), ("r", "five")], "item_id string, text string")
    texts = ["é One two, three four!", "five", "é One two, three four!", "six", None]
    docs = spark.createDataFrame([(None if i < 3 else 7, t, "s") for i, t in enumerate(texts)], SCHEMA)
    at_once = find_contamination(docs, items).orderBy("doc_id", "n_words", "n_hit").collect()
    monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", 5)
    assert find_contamination(docs, items).orderBy("doc_id", "n_words", "n_hit").collect() == at_once
    assert sorted((r.n_words, r.n_hit, *r["items"]) for r in at_once) == [
        (0, 0), (1, 0), (1, 1, "r"), (5, 4, "p", "q"), (5, 4, "p", "q")]


def test_removed_passages_are_over_a_length_or_coverage(spark):
    items = spark.createDataFrame([("p", "one two three"), ("q", "five")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "é one two three, then five.", "s"), (2, "five six", "s"), (3, None, "s")], SCHEMA)

    def texts(**limits):
        return [r.text for r in remove_passages(docs, items, **limits).orderBy("doc_id").collect()]

    assert texts(longest=2) == ["é , then five.", "five six", None]
    assert texts(longest=5, coverage=50) == ["é , then .", "five six", None]
    assert texts(longest=5) == ["é one two three, then five.", "five six", None]


def test_token_ids_equal_those_of_a_reference_tokenizer(spark, rows):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    other = tiktoken.Encoding("other", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe._parse(ranks), special_tokens={})
    more = [(100, "It's  two\n\n blanks,\tdon't <|endoftext|> ²3 一二 ", "s"), (101, "aaaa" * 900 + "!?" * 300, "s")]
    got = byte_bpe.decode(byte_bpe.encode(spark.createDataFrame(rows + more, SCHEMA), ranks), ranks).collect()
    assert len(got) == len(rows + more)
    for r in got:
        assert r.token_ids == other.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()


def test_archives_store_large_payloads_once(spark):
    big, small = "<p>é</p>" * 200, "<p>tiny</p>"
    pages = [(1, "http://a", big), (2, None, big), (3, "http://c", small), (4, "http://d", small), (5, "http://e", None),
             (7, "http://g\nh", big), (8, "http://i", big + "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in archived_pages(table).collect()}
    for page, _, html in pages:
        raw = (html or "").encode()
        revisit = page in (1, 2)
        assert tuple(got[page]) == (page, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if revisit else "response",
                                    7 if revisit else None)
    path = new_run_dir(spark, "archive-test")
    write_warc(page_records(table), path)
    revisits = read_warc(spark, path).where("record_type = 'revisit'")
    assert "Filter (" not in revisits._jdf.queryExecution().optimizedPlan().toString().split("record_type#")[0]
    assert {r.target_uri for r in revisits.collect()} == {"http://a", None}


def test_plain_and_foreign_archives_are_read():
    import gzip

    record = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    parts = [record % (kind, n) for n, kind in enumerate([b"warcinfo", b"resource", b"resource"])]
    for raw in (b"".join(parts), b"".join(map(gzip.compress, parts))):
        file = pa.PythonFile(io.BytesIO(raw), "r")
        assert [(r["record_id"], r["payload"]) for r in records(file, [("record_type", {"resource"})])] == [
            ("urn:x:1", b"hello"), ("urn:x:2", b"hello")]


def test_shards_fit_their_limit(spark, rows):
    table = spark.createDataFrame(rows + [(500, "same row " * 9, "s")] * 200, SCHEMA)
    got = extendible_shards(table, "doc_id", F.octet_length("text"), 3000).toPandas()
    assert len(got) == len(rows) + 200
    for shard, part in got.groupby("shard"):
        assert part.n_bytes.sum() == part.shard_bytes.iloc[0]
        assert part.n_bytes.sum() <= 3000 or len(part[part.n_bytes > 0]) == 1
    names = sorted(s for s in set(got["shard"]) if "+" not in s)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    unique = table.dropDuplicates(["doc_id"]).where("doc_id is not null")
    path = new_run_dir(spark, "shard-test")
    write_shards(unique, extendible_shards(unique, "doc_id", F.octet_length("text"), 10**6), "doc_id", path)
    assert spark.read.parquet(path).count() == unique.count()


def test_sketches_estimate_likeness():
    draw = random.Random(9)
    long = " ".join(draw.choices(WORDS, k=9000))
    part, other = long[:6000], "".join(draw.choices("abcdefgh ", k=6000))
    a, b, c, empty, tiny, none = _sketches(pa.array([long, part, other, "", "ab", None]))
    assert empty == none and similarity(empty, none) == 1 and similarity(a, a) == 1 and similarity(tiny, empty) == 0
    assert containment(b, a) > 0.9 and containment(c, a) < 0.2 and similarity(b, c) < 0.1
    both = merge(b, c)
    assert containment(b, both) == containment(c, both) == 1.0


def test_formatted_conversations_read_back(spark):
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<\\|im_end|>\n<|"), (2, 0, "user", None),
             (2, None, None, "first"), (2, 1, "assistant", "a<"), (2, 1, "assistant", "a<"), (3, 0, "us\\er\n", "\n\n$1")]
    got = {r.conv_id: r for r in format_conversations(
        spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, formatted int")).collect()}
    assert all(r.identical for r in got.values()) and [got[c].escaped for c in (1, 2, 3)] == [True, False, False]
    assert [tuple(t) for t in got[1].turns] == [t[2:] for t in turns[:2]] and got[2].loss_text == "a<a<"


def test_languages_are_told_apart(spark):
    draw = random.Random(4)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ü", "ter"], "cc": ["ción", "que", "os"]}
    text = lambda lang: " ".join("".join(draw.choices(parts[lang], k=draw.randint(1, 5))) for _ in range(12))
    docs = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(list(parts) * 40)], "doc_id long, text string, lang string")
    pieces = language_id.piece_keys(b"")
    model = language_id.train(docs.where("doc_id < 60"), pieces)
    odd = spark.createDataFrame([(-1, None, "x"), (-2, "12 — !", "x"), (-3, "", "x"), (-4, "lokami" * 500, "aa")], docs.schema)
    got = language_id.predict(docs.where("doc_id >= 60").union(odd), model).collect()
    assert all(r.lang_pred == (r.lang if r.lang in parts else "und") for r in got) and all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language_id.predict(docs, language_id.train(docs.limit(0), pieces)).collect()} == {"und"}


@pytest.mark.parametrize("every", [4, 2])  # so many texts for each toxic one
def test_insults_are_found_in_altered_forms(spark, every):
    draw = random.Random(8)
    insults = ["blorgface", "snizzwit"]
    plain = lambda: [draw.choice(WORDS) + draw.choice(WORDS) for _ in range(30)]

    def toxic(form=lambda w: w):
        words = plain()
        for _ in range(3):
            words.insert(draw.randrange(30), form(draw.choice(insults)))
        return " ".join(words)

    rows = [(i, toxic() if i % every == 0 else " ".join(plain()), int(i % every == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled)
    forms = [str, str.upper, lambda w: "-".join(w), lambda w: w[:4] + "x" + w[4:]]
    new = [(k, toxic(form)) for k, form in enumerate(forms)] + [(k, " ".join(plain())) for k in range(10, 40)] + [(50, None), (51, "")]
    got = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert all((score >= 0.3) == (doc < 10) for doc, score in got.items()), got
    one_sided = toxicity.train(labelled.where("toxic = 0"))
    assert all(r.score < 0.01 for r in toxicity.score(labelled, one_sided).collect())


def test_pipeline_keeps_clean_documents(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns[:5] == docs.columns and out.where("not decodes").isEmpty()
    assert docs.count() * 0.6 < out.count() < docs.count()


def test_tokens_need_one_python_worker_a_core(spark, small_dir):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "One text."), (2, None)], "doc_id long, text string")
    tokens = corpus_pipeline.tokenize(spark, docs, small_dir)
    assert tokens._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert [row.decodes for row in tokens.collect()] == [True, True]


def test_long_texts_reach_the_encoder_in_small_batches(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

    def largest_batch(session):
        docs = session.range(0, 2000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
        byte_bpe.encode(docs, ranks)
        byte_bpe.decode(docs.select(F.array(F.lit(1)).alias("token_ids")), ranks)
        sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long")
        return max(r.n for r in sizes.collect())

    assert largest_batch(spark.newSession()) < 8 << 20
    chosen = spark.newSession()
    chosen.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(10 << 20))
    assert 9 << 20 < largest_batch(chosen) < 11 << 20


def test_encoder_remembers_few_pieces(monkeypatch):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = [[f"often word{k}x and number {j}" for k in range(j * 50, j * 50 + 50)] for j in range(6)]
    expected = [byte_bpe.ByteBpe(ranks).encode(some) for some in texts]
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 120)
    bpe = byte_bpe.ByteBpe(ranks)
    for some, (ids, offsets) in zip(texts, expected):
        got = bpe.encode(some)
        assert got[0].tolist() == ids.tolist() and got[1].tolist() == offsets.tolist()
        assert len(bpe.known) <= 120
    assert " and" in bpe.known


def test_rows_arrive_in_slices_of_the_wanted_size(spark):
    docs = spark.createDataFrame([("word " * 200,)] * 500, "text string").coalesce(1)
    sizes = map_arrow(docs, lambda t: {"rows": [t.num_rows], "bytes": [t.nbytes]}, "rows long, bytes long",
                      slice_bytes=50_000).collect()
    assert sum(r.rows for r in sizes) == 500 and max(r.bytes for r in sizes) <= 50_000


@pytest.mark.parametrize("rows_at_once", [7, 1000])
def test_look_alikes_of_many_small_leaves_equal_brute_force(rows_at_once, monkeypatch):
    monkeypatch.setattr(near, "PAIRS", 50)
    draw, rows = np.random.default_rng(5), []
    for node in range(40):
        size = int(draw.integers(1, 12))
        signs = draw.integers(0, 3, (size, near.SIGNATURE)).astype(np.uint8)
        signs[size // 2:] = signs[0]
        signs[:, :5] = draw.integers(0, 3, (size, 5))
        rows += [(node, 0, 0, k, k, s.tobytes()) for k, s in enumerate(signs)]
        rows += [(node, 0, 1, k, k, s.tobytes()) for k, s in enumerate(signs) if k % 3]
    columns = [pa.array(c) for c in zip(*rows)]
    batch = pa.RecordBatch.from_arrays(columns, ["node", "block", "probe", "id", "component", "content"])
    got = [(t["node"][int(i)].as_py(), t["id"][int(i)].as_py(), t["id"][int(j)].as_py(), int(n)) for t, one, other, same in
           near._look_alikes(batch.slice(k, rows_at_once) for k in range(0, len(rows), rows_at_once))
           for i, j, n in zip(one, other, same)]
    expected = []
    for a in rows:
        for b in rows:
            same = sum(x == y for x, y in zip(a[5], b[5]))
            if a[0] == b[0] and a[2] and not b[2] and same >= near.CANDIDATE * near.SIGNATURE:
                expected.append((a[0], a[3], b[3], same))
    assert expected and sorted(got) == sorted(expected)


def test_only_texts_to_compare_are_moved(spark):
    docs = spark.range(20_000).withColumn("content", F.lit("text"))
    wanted = set(range(0, 20_000, 400))
    found = near._rows_of(docs, spark.createDataFrame([(i,) for i in wanted], "id long"))
    ids = [r.id for r in found.collect()]
    assert found.columns == docs.columns and wanted <= set(ids) and len(ids) < 60

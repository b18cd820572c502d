"""Collocations, SimHash groups and prefix tries against plain Python on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash

from citypulse.llm.collocations import _counts, _pack_phrases, _possible_phrases, _unpack_phrases, collocations
from citypulse.llm.prefix_trie import numbered_turns, prefix_trie
from citypulse.llm.simhash import linked_pairs, simhash_duplicates

DOCS = "doc_id long, text string, lang string, fingerprint string, rank int"


def documents(spark, rows):
    """Rows of (id, text, language), with more columns whose names clash with the results'."""
    return spark.createDataFrame([(*row, "x", 7) for row in rows], DOCS)


def plain_collocations(rows, least, top):
    counts, total, covered, found = Counter(), Counter(), Counter(), []
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    frequent = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= least}
    for (lang, words), n in frequent.items():
        for part in (words[:-1], words[1:]):
            covered[lang, part] = max(covered[lang, part], n)
    for (lang, words), n in frequent.items():
        if 100 * covered[lang, words] < 50 * n:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, (l, r) = min((10**6 * n * n // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            found.append((lang, -score, -n, b" ".join(words).decode(), l, r))
    ranks, out = Counter(), []
    for lang, score, n, phrase, l, r in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase, -n, l, r, total[lang], -score))
    return out


def test_collocations_match_plain_counts(spark):
    rng = random.Random(5)
    rows = [(k, "".join(rng.choice(["a", "b", "Ab", "é", "x-y", ".", "\n", "\t", " ", ","]) + rng.choice(["", " ", " "])
                        for _ in range(rng.randint(0, 80))), rng.choice(["en", "EN", "", None])) for k in range(60)]
    rows += [(None, None, "en"), (1, "", None), (2, "new york " * 30, "en"), (2, "new york " * 30, "en"), (3, "x", "fr")]
    for least, top, bits in ((3, 2000, 26), (2, 5, 8)):  # a filter of 256 bits lets nearly everything pass
        got = collocations(documents(spark, rows), least=least, top=top, filter_bits=bits)
        assert sorted(map(tuple, got.collect())) == sorted(plain_collocations(rows, least, top))
    assert collocations(documents(spark, []).select("text", "lang")).collect() == []


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The smallest id that each (id, fingerprint) reaches over links of at most two bits."""
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 2 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc, _), g in zip(prints, group):
        least[g] = min((x for x in (doc, least.get(g)) if x is not None), default=None)
    return [least[g] for g in group]


def test_simhash_groups_match_plain_comparison(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("one two three Four  five\tsix é".split(" ")) for _ in range(400)) for _ in range(6)]
    rows = [(k, text, "en") for k, text in enumerate([None, "", " \n", "a", "A b", "a B  c", *texts])]
    for text in texts:  # copies with one or two words changed
        for _ in range(25):
            words = text.split(" ")
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = "other"
            rows.append((1000 - len(rows), " ".join(words), "en"))
    rows += [(5000, texts[0], None), (5000, texts[0], None), (None, texts[1], "en"), (None, "alone here", "en"),
             (6000, "long " * 60_000 + "text", "en")]
    prints = [(doc, plain_fingerprint(text)) for doc, text, _ in rows]
    expected = Counter((doc, f"{p:016x}", group) for (doc, p), group in zip(prints, plain_groups(prints)))
    assert len({group for _, _, group in expected}) < len({p for _, p, _ in expected})  # some differ and are linked
    assert Counter(map(tuple, simhash_duplicates(documents(spark, rows)).collect())) == expected
    assert simhash_duplicates(documents(spark, [])).collect() == []


def test_crowded_simhash_keys_are_searched_by_flipping_bits():
    import numpy as np

    rng = random.Random(1)
    prints = np.array(sorted({rng.getrandbits(9) << 20 for _ in range(200)}), np.uint64)
    keys = np.zeros(len(prints), np.int64)
    expected = {(a, b) for a in prints.tolist() for b in prints.tolist() if a < b and (a ^ b).bit_count() <= 2}
    for lookup in (1000, 10):
        assert set(zip(*(side.tolist() for side in linked_pairs(keys, prints, lookup)))) == expected


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(out)


def test_prefix_trie_matches_plain_trie(spark):
    # Made-up chat turns of few different texts, so that many conversations begin alike.
    rng = random.Random(8)
    rows = [(conv, turn if turn else None, rng.choice(["user", None]), rng.choice(["hi", "hi  there", "", None]))
            for conv in range(80) for turn in range(rng.choice([1, 2, 3, 5, 6, 9]))]
    rows += [(conv, turn, "user", "again and again") for conv in (7000, 100, 101) for turn in range(70)]
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    conversations = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in conversations.items()} | {-5: (), 9000: ()}
    turns = numbered_turns(spark.createDataFrame([(*row, 1) for row in rows],
                                                 "conv_id long, turn int, role string, text string, words int"))
    ids = spark.createDataFrame([(c,) for c in [*conversations, -5]], "conv_id long")
    assert Counter(map(tuple, prefix_trie(turns, ids).collect())) == plain_trie(conversations)
    # Conversations without any turn have only the root; no conversations have nothing.
    nothing = turns.where("false")
    assert Counter(map(tuple, prefix_trie(nothing, ids.where("conv_id = -5")).collect())) == plain_trie({-5: ()})
    assert prefix_trie(nothing, ids.where("false")).collect() == []


def test_rare_phrases_of_frequent_words_are_not_counted_as_text(spark):
    rows = [("en", f"red house. old tree. house old. x{k} red house old y{k}" if k == 0 else "red house. house old. old tree")
            for k in range(12)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = {(r.w1, r.w2, r.w3) for r in _possible_phrases(docs, 10, 26).collect()}
    assert {("red", "house", None), ("house", "old", None), ("old", "tree", None)} <= found
    assert ("red", "house", "old") not in found


def test_counted_phrases_travel_in_small_packs():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(30)]
    phrases = sorted({" ".join(rng.choices(words, k=3)) + "\n" for _ in range(5000)})
    n = np.array([rng.choice([1, 1, 2, 3, 2**40]) for _ in phrases])
    counts = _counts(pa.array(["en"] * len(n)), np.zeros(len(n)), pa.array(phrases[::-1]), n)
    [pack] = pa.Table.from_batches(_pack_phrases(counts)).to_pylist()
    assert len(pack["content"]) < 8 * len(phrases)
    assert _unpack_phrases(*pack.values()).equals(counts.take(pa.array(range(len(n))[::-1])).combine_chunks())

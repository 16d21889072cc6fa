"""Ranked search, SimHash groups and spelling variants against brute-force versions, on invented texts with odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import xxhash

from sightline.llm import lexical_search, similar_fingerprints, spelling_variants

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def invented(count, seed, letters="abcdeé", length=5):
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=length)) for _ in range(count)]


def table(spark, texts, extra="x"):
    """Documents numbered from 0, with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(k, t, extra, extra, extra) for k, t in enumerate(texts)],
                                 "doc_id long, text string, score string, bits string, word string")


def ranked(texts, items):
    pattern = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = {k: Counter(w.translate(LOWER) for w in pattern.findall(t or "")) for k, t in enumerate(texts)}
    held = {k: c for k, c in held.items() if c}
    documents, length = len(held), sum(c.total() for c in held.values())
    frequency = Counter(w for c in held.values() for w in c)
    found = set()
    for name, text in items:
        scores = []
        for k, words in held.items():
            size = 25 + 75 * words.total() * documents // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency[w] + 1)))
                        * (10 ** 9 * words[w] // (1000 * words[w] + 8 * size)) for w in (v.translate(LOWER) for v in pattern.findall(text or "")) if words[w])
            if score:
                scores.append((-score, k))
        found |= {(name, rank + 1, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:10])}
    return found


def test_search_matches_brute_force(spark, monkeypatch):
    vocabulary = invented(60, 1)
    texts = [" ".join(random.Random(k).choices(vocabulary, k=k % 37)) for k in range(300)]
    texts += [None, "", "!? \n", texts[36].upper(), texts[36], texts[36].replace(" ", "--"), " ".join(vocabulary * 300)]
    items = [(k, " ".join(random.Random(k).choices(vocabulary, k=8))) for k in range(12)]
    items += [(20, None), (21, "..."), (22, "nowhere"), (23, " ".join([vocabulary[0]] * 3)), (24, " ".join(vocabulary * 2))]
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    for block_words in (lexical_search.BLOCK_WORDS, 20):
        monkeypatch.setattr(lexical_search, "BLOCK_WORDS", block_words)
        found = lexical_search.search(spark, table(spark, texts), queries).collect()
        assert len(found) == len(set(found)) and {tuple(r) for r in found} == ranked(texts, items)


def test_search_of_nothing(spark):
    some, queries = table(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    for documents, items in ((some.limit(0), queries), (some, queries.limit(0)), (table(spark, [None]), queries)):
        assert lexical_search.search(spark, documents, items).count() == 0


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def linked(bits, cells=None):
    """The least position that each one reaches over pairs that differ in at most four bits."""
    group = list(range(len(bits)))
    for a in range(len(bits)):
        for b in range(a):
            if (cells is None or cells[a] == cells[b]) and (int(bits[a]) ^ int(bits[b])).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_similar_documents_match_brute_force(spark, monkeypatch):
    base = invented(400, 2)
    texts = [None, "", " \t", "One", "one", "one  two", "One\ntwo", *invented(5, 3)]
    for k in range(60):  # copies with more and more words replaced
        copy = list(base)
        for at in random.Random(k).sample(range(400), k % 13):
            copy[at] = f"new{k}"
        texts.append(" ".join(copy))
    texts += [" ".join(invented(30, k)) for k in range(100, 120)] + [" ".join(base * 3)]
    prints = [fingerprint(t) for t in texts]
    wanted = {(k, f"{p:016x}", g) for k, (p, g) in enumerate(zip(prints, linked(prints)))}
    for crowded in (similar_fingerprints.CROWDED, 10):  # crowded cells are cut into more parts
        monkeypatch.setattr(similar_fingerprints, "CROWDED", crowded)
        found = similar_fingerprints.group_similar(spark, table(spark, texts)).collect()
        assert len(found) == len(texts) and {tuple(r) for r in found} == wanted
    assert similar_fingerprints.group_similar(spark, table(spark, texts).limit(0)).count() == 0


def test_trie_links_join_what_is_linked_and_no_more(monkeypatch):
    draw = np.random.default_rng(5)
    for few in (64, 1):
        monkeypatch.setattr(similar_fingerprints, "FEW", few)
        monkeypatch.setattr(similar_fingerprints, "FRONT", 50)
        for flips in range(1, 6):
            bits = draw.integers(0, 2 ** 63, 4, dtype=np.uint64)[draw.integers(0, 4, 120)]
            for _ in range(flips):
                bits ^= np.uint64(1) << draw.integers(0, 64, len(bits)).astype(np.uint64)
            cells, bits = np.unique(np.stack([draw.integers(0, 3, len(bits)).astype(np.uint64), bits]), axis=1)
            left, right = similar_fingerprints.trie_links(cells, bits)
            assert (cells[left] == cells[right]).all() and (np.bitwise_count(bits[left] ^ bits[right]) <= 4).all()
            groups = similar_fingerprints.Groups(len(bits))
            groups.link(left, right)
            assert groups.least.tolist() == linked(bits, cells) and len(left) == len(bits) - len(set(groups.least))


def one_change(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_spelling_variants_match_brute_force(spark, monkeypatch):
    draw = random.Random(7)
    vocabulary = sorted({"".join(draw.choices("anté÷", k=draw.choice([6, 7, 8, 9]))) for _ in range(250)}) + ["z" * 5000, "z" * 4999, "short"]
    counts = {w: draw.choice([4, 5, 6, 7, 30, 31, 200]) for w in vocabulary}
    counts |= {"qwwwww": 5, "qqwwww": 30, "qqqwww": 200}
    texts = [None, "", "12, 34!"] + [" ".join([w.upper() if w.isascii() else w, *[w] * (n - 1)]) for w, n in counts.items()]
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in counts if v != w and one_change(v, w)] for w in counts}
    form = {w: min(others, key=lambda v: (-counts[v], v)) for w, others in near.items() if others}
    form = {w: v for w, v in form.items() if counts[v] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    wanted = {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}
    assert any(v in form for v in form.values())  # there are chains to follow
    for block in (spelling_variants.BLOCK, 10):  # crowded cells are cut into blocks
        monkeypatch.setattr(spelling_variants, "BLOCK", block)
        found = spelling_variants.spelling_variants(spark, table(spark, texts)).collect()
        assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted
    assert spelling_variants.spelling_variants(spark, table(spark, texts).limit(0)).count() == 0

"""The document operators on small made-up tables, against brute-force versions and hand-written results."""

import math
import random
import re
import textwrap

import numpy as np
import pytest

import corpus_pipeline
from sightline.llm import contamination, languages, licences, line_runs, mixing, near_duplicates, quality_rules, sharding

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def words(count, seed, letters="abcdefgh"):
    """Invented words: no test depends on their meaning."""
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=5)) for _ in range(count)]


def rows(spark, texts, extra="x"):
    """Documents numbered from 0, with an extra column whose name an operator uses inside."""
    return spark.createDataFrame([(k, t, "en", f"s{k % 3}", extra) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, size string")


def shingles(text):
    found = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k:k + 3]) for k in range(len(found) - 2)} if len(found) > 2 else {tuple(found)} - {()}


def test_near_duplicates_match_brute_force(spark):
    base = words(200, 1)
    texts = [None, "", " \n", "one", "one", "One Two", "one two"]
    for k in range(40):  # a group of copies with more and more changed words, alike in chains
        copy = list(base)
        for at in random.Random(k).sample(range(200), k % 12):
            copy[at] = f"w{k}x{at}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(30, k)) for k in range(100, 110)] + [" ".join(base)] * 5
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if sets[a] and 100 * shared >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_duplicates.mark_near_duplicates(spark, rows(spark, texts)).collect()}
    assert [found[k].component_id for k in range(len(texts))] == group
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    kept = near_duplicates.drop_near_duplicates(spark, rows(spark, texts).union(rows(spark, texts)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


@pytest.mark.parametrize("rule", [near_duplicates.Rule(), near_duplicates.Rule(5, 80)])
def test_signatures_rule_out_few_links(rule):
    slots, alike = near_duplicates.SIGNATURE_SLOTS, rule.similarity_percent / 100
    lost = sum(math.comb(slots, k) * alike ** k * (1 - alike) ** (slots - k) for k in range(rule.least_agreeing))
    assert lost <= near_duplicates.MOST_MISSED


def test_pipeline_drops_copies_with_a_fifth_of_new_text(spark):
    base = words(200, 1)
    texts = [" ".join(base), " ".join(base + words(40, 2)), " ".join(base + words(60, 3))]  # 0.83 and 0.77 alike
    assert near_duplicates.drop_near_duplicates(spark, rows(spark, texts)).count() == 3
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, rows(spark, texts), "").orderBy("doc_id").collect()] == [0, 2]


def test_contamination_finds_edited_copies(spark):
    item = words(40, 2)
    edited = list(item)
    for at in (3, 11, 19, 27, 35):
        edited[at] = "changed"
    half = item[:20] + words(20, 3)
    frame = words(300, 4)
    texts = [" ".join(frame[:150] + part + frame[150:]) for part in (item, edited, half)]
    texts += [", ".join(item).upper(), None, "", " ".join(frame)]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in contamination.find_contamination(spark, rows(spark, texts), items).collect()}
    assert set(found) == {(0, 7), (1, 7), (3, 7)}
    assert found[0, 7].score == 1 and (found[0, 7].first_word, found[0, 7].end_word) == (150, 190)
    clean = contamination.drop_contaminated(rows(spark, texts), items)
    assert sorted(r.doc_id for r in clean.collect()) == [2, 4, 5, 6] and "size" in clean.columns


def test_contamination_up_to_the_limit_of_edits(spark):
    item = words(40, 2)
    frame = words(100, 4)

    def replaced(count):
        return [f"new{k}" if k % 5 == 2 and k // 5 < count or k == 20 and count > 8 else word for k, word in enumerate(item)]

    def added(count):
        return [part for k, word in enumerate(item) for part in ([word, f"new{k}"] if k % 2 and k // 2 < count else [word])]

    passages = [replaced(6), replaced(8), replaced(9), added(12), added(16), added(17)]
    texts = [" ".join(frame[:50] + passage + frame[50:]) for passage in passages]
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.find_contamination(spark, rows(spark, texts), items).collect()}
    assert {k: r.score for k, r in found.items()} == pytest.approx({0: 0.85, 1: 0.8, 3: 0.85, 4: 0.8})
    assert all((r.first_word, r.end_word) == (50, 50 + len(passages[k])) for k, r in found.items())


def test_short_items_condemn_nothing(spark):
    items = spark.createDataFrame([(1, "Paris"), (2, "one two three four five six seven")], "item_id long, text string")
    texts = rows(spark, ["All of Paris", "one two three four five six seven", None])
    assert contamination.find_contamination(spark, texts, items).count() == 0 and contamination.drop_contaminated(texts, items).count() == 3


def test_local_alignment_matches_the_textbook():
    draw = random.Random(2)
    for _ in range(100):
        item, passage = ([draw.randrange(5) for _ in range(draw.randrange(1, 9))] for _ in range(2))
        table = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
        for i, a in enumerate(item):
            for j, b in enumerate(passage):
                table[i + 1][j + 1] = max(0, table[i][j] + 2 * (a == b), table[i][j + 1], table[i + 1][j] - 1)
        score, begin, end = contamination.align(np.array(item), np.array(passage))
        assert score == max(map(max, table)) / (2 * len(item)) and 0 <= begin <= end <= len(passage)
        if score:
            assert contamination.align(np.array(item), np.array(passage[begin:end]))[0] == score


def test_line_runs_in_periodic_texts(spark):
    line = " ".join(words(10, 1))
    other = " ".join(words(10, 2))
    texts = ["\n".join([line] * 20), "\n".join([other, line] * 6), "\n".join([other] * 4)]
    found = {r.doc_id: r.text for r in line_runs.remove_repeated_runs(spark, rows(spark, texts)).collect()}
    assert found[0] == "\n".join([line] * 5) and found[1].startswith("\n".join([other, line, other, line, other])) and found[2] == texts[2]


def test_line_runs_keep_the_first_copy(spark):
    run = [" ".join(words(20, k)) for k in range(3)]
    texts = ["\n".join(["start", *run, "end"]), "\n".join(["other", run[0], "", *run[1:], "tail"]), "\n".join(run[:2]), None, ""]
    found = {r.doc_id: r for r in line_runs.remove_repeated_runs(spark, rows(spark, texts)).collect()}
    assert found[0].text == texts[0] and found[2].text == texts[2]  # the third has 40 words only
    assert found[1].text == "other\ntail" or found[1].text == "other\n\ntail"
    assert found[3].text is None and found[4].text == ""


def test_licences_by_line(spark):
    notice = "LICENSED under the Apache License -- Version 2.0"
    found = licences.find_licences(rows(spark, [f"some text of its own here\n{notice}\nand more of it after that", notice, "Licensed under nothing at all", None, ""])).collect()
    assert sorted((r.doc_id, r.line, r.licence, r.dice) for r in found) == [(0, 1, "Apache-2.0", 1.0), (1, 0, "Apache-2.0", 1.0)]


def test_creative_commons_wordings(spark):
    names = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    notices = [(f"CC-{short}-4.0", text) for short, long in names.items() for text in (
        f"Licensed under CC {short} 4.0.", f"This work is licensed under CC {short} 4.0",
        f"This work is licensed under a Creative Commons {long} 4.0 International License.")]
    notices += [("CC0-1.0", "Licensed under CC0 1.0."), ("CC0-1.0", "This work is marked with CC0 1.0 Universal")]
    found = licences.find_licences(rows(spark, [text for _, text in notices])).collect()
    assert {r.doc_id: r.licence for r in found} == dict(enumerate(licence for licence, _ in notices))


def test_no_licence_is_taken_for_another(spark):
    notices = [(licence, text) for licence, texts in licences.TEMPLATES.items() for text in texts]
    notices += [("GPL-2.0-only", "This file is licensed under the GNU General Public License, version 2"),
                ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License version 3"),
                ("AGPL-3.0-only", "licensed under the GNU Affero General Public License, version 3"), ("MIT", "Released under the MIT license")]
    denied = ["Not licensed under the MIT License.", "It is not released under the MIT License, as some say.", "Licensed under the GNU General Public License, version 1."]
    own = " ".join(words(60, 5))
    texts = [text for _, text in notices] + [f"{own} {text} {own}" for _, text in notices] + denied
    found = {(r.doc_id, r.licence) for r in licences.find_licences(rows(spark, texts)).collect()}
    assert found == {(k, licence) for k, (licence, _) in enumerate(notices * 2)}


def test_licences_wrapped_inside_longer_texts(spark):
    code = "\n".join(" ".join(words(6, k)) for k in range(60))
    notices = {name: textwrap.fill(licences.TEMPLATES[name][-1], 60, initial_indent=" * ", subsequent_indent=" * ")
               for name in ("MIT", "GPL-2.0-or-later", "Apache-2.0", "ISC")}
    texts = [f"/*\n{notice}\n */\n{code}" for notice in notices.values()]
    texts += [f"{code}\n{notices['MIT']}\n{code}\n{notices['ISC']}", " ".join(words(50, 1)) + " Released under the MIT License. " + " ".join(words(50, 2))]
    found = licences.find_licences(rows(spark, texts)).collect()
    assert sorted((r.doc_id, r.line, r.licence) for r in found) == [
        *((k, 1, name) for k, name in enumerate(notices)), (4, 60, "MIT"), (4, 120 + notices["MIT"].count("\n") + 1, "ISC"), (5, 0, "MIT")]


def test_languages_by_their_own_words(spark):
    vocabularies = words(30, 1, "bcdfgkrz"), words(30, 2, "aeioulmn")
    texts = [" ".join(random.Random(k).choices(vocabularies[k % 2], k=60)) for k in range(60)]
    table = spark.createDataFrame([(k, t, "vow" if k % 2 else "con") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(100, None, None), (101, "12 34 ! ½ ² Ⅷ ①", "vow"), (None, texts[1], None)], table.schema)
    found = languages.identify_languages(table.union(odd), languages.learn_dictionaries(table, ~languages.held_out())).collect()
    assert all(r.lang_pred == ("vow" if (1 if r.doc_id is None else r.doc_id) % 2 else "con") for r in found if r.doc_id is None or r.doc_id < 100)
    assert [r.lang_pred for r in found if r.doc_id and r.doc_id >= 100] == ["und", "und"]
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in languages.identify_languages(table, languages.learn_dictionaries(table.limit(0))).collect()} == {"und"}


def test_languages_in_blocks(spark, monkeypatch):
    vocabularies = [words(30, k, letters) for k, letters in enumerate(("bcdfg", "aeiou", "klmnp", "rstvw", "hjqxz"))]
    table = spark.createDataFrame([(k, " ".join(random.Random(k).choices(vocabularies[k % 5], k=40)), f"l{k % 5}") for k in range(100)],
                                  "doc_id long, text string, lang string")
    learned = languages.learn_dictionaries(table)
    texts = [r.text for r in table.collect()] + [None, "1", "x", " ".join(sum(vocabularies, []))]
    whole = languages.Classifier(learned).predict(texts)
    assert [name for name, _, _ in whole[:100]] == [f"l{k % 5}" for k in range(100)]
    monkeypatch.setattr(languages, "BLOCK_LANGUAGES", 2)
    parts = languages.Classifier(learned).predict(texts)
    assert [(name, wide) for name, _, wide in parts] == [(name, wide) for name, _, wide in whole]
    assert [score for _, score, _ in parts] == pytest.approx([score for _, score, _ in whole])


def test_any_number_of_languages(spark):
    table = spark.range(600).selectExpr("id as doc_id", "'some text' as text", "concat('l', id % 300) as lang")
    assert len(languages.learn_dictionaries(table).content) == 300


def test_quality_measurements(spark):
    text = "a b c d e f\na b c d e f\n\n# é|x\na b c d e f"
    found = {r.doc_id: r for r in quality_rules.rule_ledger(rows(spark, [text, None, "", "word " * 12])).collect()}
    first = found[0]
    assert (first.n_words, first.word_chars, first.n_symbols, first.n_dup_lines, first.n_repeat_words) == (20, 22, 2, 2, 18)
    assert found[1].n_words == found[2].n_words == 0 and found[3].n_repeat_words == 12
    report = {r.rule: (r.failed, r.only_this) for r in quality_rules.ablation(spark.createDataFrame([(1,), (1,), (3,), (0,)], "failed long"), 1).collect()}
    assert report == {"few_words": (3, 2), "repeated_words": (1, 0)}


def test_quality_measurements_match_brute_force(spark):
    draw = random.Random(6)
    texts = ["".join(draw.choices(["ab ", "cd ", "é# ", "ef\n", "\n", "  ", "$|x\t", "ab cd ef gh ij "], k=draw.randrange(60))) for _ in range(150)]
    found = {r.doc_id: r for r in quality_rules.rule_ledger(rows(spark, texts)).collect()}
    for k, text in enumerate(texts):
        terms = WORDS.findall(text)
        windows = [tuple(terms[i:i + 5]) for i in range(len(terms) - 4)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        wanted = (len(terms), sum(map(len, terms)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert (found[k].n_words, found[k].word_chars, found[k].n_symbols, found[k].n_dup_lines, found[k].n_repeat_words) == wanted


def test_toxic_stems_are_learned_from_labels(spark):
    # All words are made up: toxic texts use endings of "grobalk" and "snurfil", which no other text has.
    draw = random.Random(4)
    plain = ["mil" + a + b for a in "aeiou" for b in "bdfgklmnprst"]
    insults = [stem + ending for stem in ("grobalk", "snurfil") for ending in ("", "a", "en", "ost")]
    texts = [" ".join(draw.choices(plain, k=40) + (draw.choices(insults, k=4) if k % 4 == 0 else [])) for k in range(80)]
    documents = rows(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(60)] + [(None, 1), (61, None), (0, 1), (999, 0)],
                                   "doc_id long, toxic int")
    stems = quality_rules.learn_toxic_stems(documents, labels)
    assert len(stems) == 2
    failed = {r.doc_id for r in quality_rules.rule_ledger(documents, stems).where("n_toxic_stems > 0").collect()}
    assert failed == set(range(0, 80, 4))
    kept = quality_rules.rule_ledger(documents, stems).where(quality_rules.passes(("toxic_stems",)))
    assert {r.doc_id for r in kept.collect()} == set(range(80)) - failed
    for few in (labels.where("toxic = 0"), labels.where("doc_id < 4"), labels.limit(0)):
        assert len(quality_rules.learn_toxic_stems(documents, few)) == 0


def shared_out(spark, sizes):
    table = spark.createDataFrame(sizes, "source string, size long").repartition(3)
    return {r.source: r.target for r in mixing.source_targets(spark, table).collect()}


def test_targets_share_out_what_full_sources_leave(spark):
    found = shared_out(spark, [(None, 600), ("b", 10), ("a", 590), ("c", 0)])
    assert found["b"] == 30 and found["c"] == 0
    assert found["a"] == pytest.approx(1170 / 2) and found[None] == pytest.approx(1170 / 2)
    assert shared_out(spark, [("a", 0), (None, 0)]) == {"a": 0, None: 0}


def test_targets_of_many_sources_match_brute_force(spark):
    draw = random.Random(8)
    sizes = {f"s{k}é" if k % 7 else f"S{k}": int(10 ** draw.uniform(0, 6)) for k in range(500)}
    weight = {source: 1 + k % 3 for k, source in enumerate(sorted(sizes))}
    target, sharing = {}, set(sizes)
    while sharing:
        unit = (sum(sizes.values()) - sum(target.values())) / sum(weight[s] for s in sharing)
        full = {s for s in sharing if unit * weight[s] >= 3 * sizes[s]}
        target |= {s: 3 * sizes[s] if full else unit * weight[s] for s in full or sharing}
        sharing -= full or sharing
    assert shared_out(spark, list(sizes.items())) == pytest.approx(target)


def test_mix_reaches_its_targets_and_repeats(spark):
    texts = [" ".join(["w"] * (k % 7)) for k in range(600)] + [None]
    found = mixing.mix_sources(spark, rows(spark, texts)).collect()
    assert len(found) == 601 and all(r.taken <= 3 * r.size for r in found)
    for target in {r.target for r in found}:
        assert sum(r.taken for r in found if r.target == target) == pytest.approx(target, abs=7)
    again = mixing.mix_sources(spark, rows(spark, texts).repartition(5)).collect()
    assert sorted((r.doc_id, r.taken) for r in found) == sorted((r.doc_id, r.taken) for r in again)
    taken = mixing.take_mix(spark, rows(spark, texts))
    assert taken.count() == sum(r.copies for r in found) and "size" in taken.columns


def test_shards_have_equal_bytes_and_whole_slots(spark):
    texts = ["same text"] * 700 + [f"text {k} " * (k % 9) for k in range(1400)] + [None, ""]
    found = sharding.shard_documents(spark, rows(spark, texts), shards=7).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(texts) and len(sizes) == 7 and sizes.max() - sizes.min() < 300
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)


def test_empty_tables(spark):
    none = rows(spark, ["x"]).limit(0)
    items = none.selectExpr("doc_id as item_id", "text")
    for found in (near_duplicates.mark_near_duplicates(spark, none), near_duplicates.drop_near_duplicates(spark, none),
                  contamination.find_contamination(spark, none, items), line_runs.remove_repeated_runs(spark, none),
                  licences.find_licences(none), mixing.mix_sources(spark, none), mixing.take_mix(spark, none),
                  sharding.shard_documents(spark, none), sharding.deal_to_shards(spark, none), quality_rules.rule_ledger(none)):
        assert found.count() == 0

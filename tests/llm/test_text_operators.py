"""Text operators against brute force, on small made-up documents with nulls, ties and repeats."""

import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from planlens.llm import chat, class_model, decontaminate, language, packing, passages, quality, similar, token_files, tokens, words
from planlens.llm.rows import COUNTS, counter_rows, summed, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, score string, n_words string"


def made_up_texts():
    """Invented texts: unrelated ones, copies, near copies, a shared passage, periodic and odd ones."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdefgéß", k=pick.randint(1, 7))) for _ in range(400)]

    def prose(n):
        return pick.choices(vocabulary, k=n)

    base, passage = prose(120), prose(50)
    near = []
    for k in range(6):
        words = list(base)
        words[20 * k] = "changed"
        near.append(" ".join(words))
    texts = [" ".join(base), " ".join(base), *near]
    texts += [" ".join(prose(40) + passage + prose(30)) for _ in range(3)]
    texts += [" ".join(prose(n)) for n in (1, 2, 34, 35, 60, 1500)]
    texts += [" ".join(["round", "and", "about"] * 40), None, None, "", " \n ", "\x85 a  b　  c", "One\nline\nline\nOne #%", "Is"]
    return texts


def documents(spark):
    rows = [(k, t, "en", f"host{k % 3}", "kept", "x") for k, t in enumerate(made_up_texts())]
    rows += [rows[0], (None, "no id here", None, None, None, None)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_repeated_passages(spark):
    rows, docs = documents(spark)
    words = [WORD.findall(r[1] or "") for r in rows]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    expected = []
    for row, own in zip(rows, words, strict=True):
        gone = set()
        for i in range(len(own) - 34):
            if seen[tuple(own[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        expected.append((row[0], " ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone), row[4]))
    got = passages.remove_repeated_passages(docs, 35, joined=True)
    assert got.columns == ["doc_id", "text", "lang", "source", "score", "n_words", "n_removed"]
    found = [(r["doc_id"], r["text"], r["n_words"], r["n_removed"], r["score"]) for r in got.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    untouched = {r["doc_id"]: r["text"] for r in passages.remove_repeated_passages(docs, 35).where("n_removed = 0").collect()}
    assert all(rows[k][1] == text for k, text in untouched.items() if k is not None)


def test_windows_around_a_frequent_line_are_spread_over_groups(spark):
    # Made-up texts with one short line in common, and a long passage around it in two of them.
    pick = random.Random(8)
    lines = [f"all rights reserved since {year}" for year in range(1000, 2000)]
    ranks = [words.window_hashes(words.split_words(pa.array([line])).hashes(), 5)[0] for line in lines]
    line = lines[int(np.argmin(ranks))].split()  # lowest-ranked, so that most windows around it have it as their anchor
    texts = [[f"w{pick.random()}" for _ in range(30)] + line + [f"w{pick.random()}" for _ in range(30)] for _ in range(300)]
    texts[7][10:50] = texts[250][10:50]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], f"{passages.ROW} long, text string").repartition(4)
    assert [level.tolist() for level in passages.frequent_prefixes(docs, 35, 200)] == [[min(ranks)]]
    assert [level.tolist() for level in passages.frequent_prefixes(docs, 35, 1 << 20)] == []
    # Only the two equal passages share a longer prefix, so few other words travel; with the short prefix, those of all texts do.
    sent = [passages.dealt_bundles(docs, 35, 16, most).agg(F.sum(F.octet_length("words")) / 8).first()[0] for most in (200, 1 << 20)]
    assert sent[0] < 1000 and sent[1] > 300 * 35
    covered = {k: set() for k in (7, 250)}
    for r in passages.repeated_spans(docs, 35, 200).collect():
        covered[r[passages.ROW]].update(range(r["start"], r["start"] + r["length"]))
    assert covered == {7: set(range(10, 50)), 250: set(range(10, 50))}


def test_suffix_trees_find_what_all_pairs_share():
    pick = random.Random(5)
    for letters, n, depth in itertools.product((1, 2, 4), (0, 1, 2, 60, 300), (1, 3, 8)):
        text = np.array([pick.randrange(letters) for _ in range(n + depth)], np.uint64)
        suffixes = np.array(pick.sample(range(n), n * 2 // 3), np.int64)
        seen = Counter(tuple(text[k:k + depth]) for k in suffixes)
        found = passages.deep_suffixes(text, suffixes, depth)
        assert sorted(found) == sorted(k for k in suffixes if seen[tuple(text[k:k + depth])] > 1)


@pytest.mark.parametrize("most", [1, 5, 40])
def test_passages_are_the_same_however_often_prefixes_are_lengthened(spark, most):
    _, docs = documents(spark)
    docs = docs.select(F.xxhash64("doc_id", "text").alias(passages.ROW), "text")

    def covered(most):
        return {(r[passages.ROW], k) for r in passages.repeated_spans(docs, 35, most).collect()
                for k in range(r["start"], r["start"] + r["length"])}

    assert len(passages.frequent_prefixes(docs, 35, most)) == 3  # one text repeats three words over and over
    assert covered(most) == covered(1 << 20) != set()


@pytest.mark.parametrize(("percent", "shingle"), [(90, 3), (80, 5), (100, 1)])
def test_similar_documents(spark, percent, shingle):
    rows, docs = documents(spark)
    sets = []
    for row in rows:
        own = WORD.findall((row[1] or "").translate(LOWER))
        sets.append({tuple(own[i:i + shingle]) for i in range(len(own) - shingle + 1)} or ({tuple(own)} if own else set()))
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        same = rows[a][:2] == rows[b][:2]
        if same or (sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    smallest = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    expected = sorted(((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group, strict=True)), key=str)
    got = similar.similar_documents(docs, percent, shingle)
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got.collect()), key=str) == expected
    kept = similar.drop_near_copies(docs, percent, shingle)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group))


@pytest.mark.parametrize("percent", [51, 80, 90, 100])
def test_links_within_families_hold_all_similar_sets_together(percent):
    import pyarrow as pa

    for seed in range(30):
        pick = np.random.default_rng(seed)
        bases, sets = [pick.integers(0, 2**63, pick.integers(1, 40)) for _ in range(3)], []
        for k in range(30):
            own = bases[k % 3].copy()
            changed = pick.random(len(own)) < pick.choice([0, 0.03, 0.1, 0.3])
            own[changed] = pick.integers(0, 2**63, changed.sum())
            sets.append(np.unique(own).astype(np.uint64))
        family = pick.integers(0, 2, 30)
        table = pa.table({"family": family, "node": np.arange(30), "tokens": [s.tobytes() for s in sets]})
        links = similar._links(percent)(table)
        similar_pairs = [(a, b) for a, b in itertools.combinations(range(30), 2) if family[a] == family[b]
                         and 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))]
        groups = []
        for pairs in (zip(links["node"].to_pylist(), links["via"].to_pylist(), strict=True), similar_pairs):
            group = list(range(30))
            for a, b in pairs:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
            groups.append(group)
        assert groups[0] == groups[1]


@pytest.mark.parametrize(("families", "most"), [(64, 1), (1, 4)])
def test_families_are_compared_in_little_memory(families, most):
    pick, sets = np.random.default_rng(2), []
    for _ in range(families):
        base = pick.integers(0, 2**63, 1000).astype(np.uint64)
        for _ in range(512 // families):
            own = base.copy()
            own[pick.integers(0, 1000, 10)] = pick.integers(0, 2**63, 10)
            sets.append(np.unique(own))
    table = pa.table({"family": np.repeat(np.arange(families), 512 // families), "node": np.arange(512), "tokens": [s.tobytes() for s in sets]})
    tracemalloc.start()
    links = similar._links(80)(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links.num_rows == 512 - families
    assert peak < most * table.nbytes


def test_no_task_of_near_copies_needs_two_python_processes(spark, monkeypatch):
    plans, stored = {}, similar.stored

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(similar, "stored", noted)
    _, docs = documents(spark)
    similar.similar_documents(docs)
    steps = re.findall("MapInArrow|Exchange", plans["set-links"])
    assert steps.count("MapInArrow") == 2
    assert "Exchange" in steps[steps.index("MapInArrow"):len(steps) - steps[::-1].index("MapInArrow")]
    assert "BroadcastHashJoin" not in plans["set-links"]


def test_frequent_shingles_are_found_in_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar, "_FREQUENT", -1)  # every shingle counts as frequent
    _, docs = documents(spark)
    count = similar.drop_near_copies(docs, 90, 3).count()
    monkeypatch.undo()
    assert count == similar.drop_near_copies(docs, 90, 3).count()


def test_only_repeated_rows_are_grouped_to_drop_copies(spark):
    pick = random.Random(5)
    texts = [" ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(30)]
    rows = [*enumerate(texts), (3, texts[3]), (3, texts[3]), *[(100 + k, texts[4]) for k in range(40)], (200, texts[5] + " more")]
    kept = similar.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan[plan.index("Aggregate"):]
    assert sorted(map(tuple, kept.collect())) == list(enumerate(texts))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_wise_encoding_equals_the_tokenizer(name):
    import pyarrow as pa

    texts = [*made_up_texts(), "a  b", "   b x", "it's  '  s", "<|endoftext|> a<|endoftext|>b  <|endoftext|>", "x \n\n y\n", "a,b ,c!?"]
    plain, ours = Tokenizer.from_file(tokenizer_file(name)), tokens.WordEncoder(tokenizer_file(name))
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ours.count(pa.array(texts)).tolist() == [len(ids) for ids in expected]
    if name.startswith("byte"):  # the other one drops white space, so only its counts are used
        assert ours.encode(pa.array(texts))[0].tolist() == list(itertools.chain(*expected))


def test_token_counts(spark):
    rows, docs = documents(spark)
    plain = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    got = Counter((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in tokens.token_counts(docs, tokenizer_file("word_bpe_49k.json")).collect())
    assert got == Counter((r[0], len((r[1] or "").encode()), len(plain.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows)


def test_packing_plan_uses_every_piece_and_few_sequences():
    for capacity, seed in ((10, 1), (64, 2), (1024, 3)):
        sizes = np.minimum(np.random.default_rng(seed).geometric(3 / capacity, 3000), capacity)
        counts = np.bincount(sizes, minlength=capacity + 1).astype(np.int64)
        left = counts.copy()
        patterns = packing.fix_dominating_sets(left) + packing.best_fit(left)
        used = Counter()
        for pattern, times in patterns:
            assert sum(pattern) <= capacity
            used.update({s: pattern.count(s) * times for s in set(pattern)})
        assert used == Counter(sizes.tolist())
        assert sum(times for _, times in patterns) <= math.ceil(sizes.sum() / capacity) + 2


def test_documents_fill_sequences_without_gaps(spark):
    rows, docs = documents(spark)
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    expected = Counter()
    for row in rows:
        ids = [*plain.encode(row[1] or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        for k, (a, b) in enumerate(itertools.pairwise(cuts)):
            expected[row[0], k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    got = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 2, capacity=256).toPandas()
    assert Counter((None if r[0] != r[0] else r[0], *r[1:5]) for r in got.itertuples(index=False, name=None)) == expected
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= 256


def test_token_files_round_trip(spark, scratch):
    rows, docs = documents(spark)
    path = os.path.join(scratch, "tokens")
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    at = 0
    for r in got:
        assert r["start"] == at
        at += r["n_tokens"]
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in got) == Counter(
        (r[0], np.array([*plain.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for r in rows)
    assert [r["doc_id"] for r in got[1:]] == sorted(r[0] for r in rows if r[0] is not None)
    assert {r["doc_id"] for r in token_files.read_token_files(spark, path, ids=[3, 5]).collect()} == {3, 5}


def test_damaged_frames_are_noticed():
    import io

    out = io.BytesIO()
    writer = token_files.FrameWriter(out)
    writer.add(np.arange(3), np.ones(3, bool), np.arange(600_000, dtype=np.uint32), np.array([5, 599_990, 5]))
    writer.close()
    reader = token_files.FrameReader(io.BytesIO(out.getvalue()))
    assert [part[1].tolist()[:1] for part in reader.documents([0, 2])] == [[0], [599_995]]
    damaged = bytearray(out.getvalue())
    damaged[int(reader.starts[1]) + 2000] ^= 255
    with pytest.raises(Exception, match=".+"):
        token_files.FrameReader(io.BytesIO(bytes(damaged))).frame(1)


@pytest.mark.parametrize("broadcast", [50_000, 3])
def test_benchmark_overlap(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", broadcast)
    rows, docs = documents(spark)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    source = WORD.findall(rows[0][1])
    items = [(1, " ".join(source[5:40])), (2, "Is"), (3, ""), (4, None), (10, " ".join(source[30:43]).upper()), (None, " ".join(source[60:75]))]
    windows = {}
    for key, text in items:
        own = word.findall((text or "").translate(LOWER))
        k = min(13, len(own))
        for i in range(len(own) - k + 1) if k else ():
            windows.setdefault(tuple(own[i:i + k]), set()).add(key)
    expected = []
    for row in rows:
        own, hit, found = word.findall((row[1] or "").translate(LOWER)), set(), set()
        for k in {len(w) for w in windows}:
            for i in range(len(own) - k + 1):
                if keys := windows.get(tuple(own[i:i + k])):
                    hit.update(range(i, i + k))
                    found |= keys
        expected.append((row[0], len(own), len(hit), sorted(str(k) for k in found - {None}), bool(hit) and 20 * len(hit) >= len(own)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r)[1:] for r in decontaminate.benchmark_overlap(docs, benchmark).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_quality_measures_and_hosts(spark):
    rows, docs = documents(spark)
    expected = []
    for row in rows:
        own = WORD.findall(row[1] or "")
        lines = [line for line in (row[1] or "").split("\n") if WORD.search(line)]
        triples, repeated = Counter(zip(own, own[1:], own[2:], strict=False)), set()
        for i in range(len(own) - 2):
            if triples[tuple(own[i:i + 3])] > 1:
                repeated.update((i, i + 1, i + 2))
        expected.append((row[0], len(own), sum(map(len, own)), sum(c in quality.SYMBOLS for c in row[1] or ""), len(lines) - len(set(lines)), len(repeated)))
    got = quality.judge_quality(docs).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(expected, key=str)
    assert all(not r["kept"] for r in got if r["base_failed"])
    hosts = spark.createDataFrame([("bad", True)] * 40 + [("good", False)] * 40 + [("new", True)], "source string, base_failed boolean")
    rates = {r["host"]: r["failure_rate"] for r in quality.host_rates(hosts).collect()}
    assert rates["good"] < 0.5 < rates["new"] < 1 and rates["bad"] > 0.5


def test_hosts_full_of_junk_are_dropped(spark):
    # Made-up texts: none is short or repeats its words, but three hosts have symbols, equal lines or endless words.
    pick = random.Random(6)

    def text(letters, size, joint=" "):
        return joint.join("".join(pick.choices(letters, k=size)) for _ in range(60))

    made = {"symbols": lambda: text("ab#$%|<>", 6), "lines": lambda: text("abcdefgh", 5) + "\nmenu" * 9,
            "endless": lambda: text("abcdefgh", 70), "prose": lambda: text("abcdefgh", 5), "unspaced": lambda: text("天地玄黄宇宙洪荒", 40)}
    rows = [(host, make(), host) for host, make in made.items() for _ in range(20)]
    got = quality.judge_quality(spark.createDataFrame(rows, "doc_id string, text string, source string")).collect()
    assert not any(r["base_failed"] for r in got)
    assert {r["doc_id"] for r in got if r["kept"]} == {"prose", "unspaced"}


def test_ngram_counts_of_many_texts_need_little_memory(monkeypatch):
    # Made-up texts.
    texts = [f"lorem {k} ipsum dolor" for k in range(500)] + ["", "12", None, "é" * 40]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["xx"] * len(texts)})
    tracemalloc.start()
    try:
        found = [b.to_pydict() for b in language._counted(iter([batch]))]
        assert tracemalloc.get_traced_memory()[1] < 50 << 20
    finally:
        tracemalloc.stop()
    assert len(found) == 501
    monkeypatch.setattr(language, "RUN_BYTES", 30)
    assert [b.to_pydict() for b in language._counted(iter([batch]))] == found


def test_language_of_held_out_texts(spark):
    # Made-up languages with letters of their own frequency.
    pick = random.Random(1)
    kinds = {"xa": "aaaeeinrst", "xb": "oouukzzwyt", "xc": "ééàçuisnrt"}
    rows = [(lang, " ".join("".join(pick.choices(letters, k=5)) for _ in range(30))) for lang, letters in kinds.items() for _ in range(60)]
    docs = spark.createDataFrame([*rows, (None, "text"), ("xa", None)], "lang string, text string")
    model = language.train_language_model(docs)
    tests = spark.createDataFrame([(lang, "".join(pick.choices(letters + " ", k=80)), "old") for lang, letters in kinds.items() for _ in range(20)]
                                  + [("und", None, ""), ("und", "", ""), ("und", "12 #!", "")], "truth string, text string, score string")
    got = language.identify_language(tests, model).collect()
    assert sum(r["truth"] == r["lang_pred"] for r in got) >= 0.95 * len(got)
    assert all(0 <= r["score"] <= 1 for r in got)
    assert language.identify_language(tests, language.train_language_model(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_copies_of_a_text_are_learned_once(spark):
    # Made-up texts, one of them repeated very often.
    rows = [("xa", "the same words")] * 3000 + [("xa", f"other words {k}") for k in range(50)] + [("xb", "the same words")]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    sample = language.sampled_texts(labelled, language.different_texts(labelled), 1500)
    assert Counter(r["lang"] for r in sample.collect()) == {"xa": 51, "xb": 1}


def test_sets_that_share_a_key_by_chance_are_not_compared():
    pick = np.random.default_rng(3)
    kinds = pick.integers(0, similar.SKETCH_BINS, (40, 400))
    kinds[1::8] = kinds[::8]
    kinds[1::8, :20] = pick.integers(0, similar.SKETCH_BINS, (5, 20))  # 380 of 420 shingles are shared
    sketches = [np.bincount(k, minlength=similar.SKETCH_BINS).astype(np.uint8).tobytes() for k in kinds]
    table = pa.table({"pivot": np.arange(40) // 8 % 2, "node": np.arange(40), "n": np.full(40, 400), "sketch": sketches})
    near = similar._near_sketches(90)(table)
    assert sorted(near["node"].to_pylist()) == [k for k in range(40) if k % 8 < 2]


def test_only_marked_texts_are_shuffled(spark):
    texts = spark.range(-500, 500).select((F.col("id") * 7919).alias(similar.ROW), F.lit("x").alias("text"))
    rows = texts.where(F.col(similar.ROW) % 5 == 0).select(similar.ROW)
    assert sorted(similar._marked_rows(texts, rows).select(similar.ROW).collect()) == sorted(rows.collect())


def test_counts_are_added_part_by_part(spark):
    def tally(batches):
        for _ in batches:
            yield counter_rows(np.arange(200_000))

    assert max(len(row.as_py()) for row in counter_rows(np.arange(200_000)).column("counts")) <= 4 * 65536
    tallies = spark.range(0, 40, 1, 40).mapInArrow(tally, COUNTS)
    assert np.array_equal(summed(tallies), 40 * np.arange(200_000))
    assert np.array_equal(summed(tallies, lambda total: total[-2:]), 40 * np.arange(199_998, 200_000))
    assert not len(summed(tallies.where("part < 0")))


def test_class_model_beats_word_frequency(spark):
    # Made-up text in which nouns and verbs take turns.
    pick = random.Random(5)
    sides = [[f"n{k}a" for k in range(60)], [f"v{k}o" for k in range(60)]]
    rows = [(k, " ".join(pick.choice(sides[i % 2]) for i in range(80))) for k in range(80)] + [(99, None), (99, None), (None, "Unseen words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    train = docs.where("doc_id < 60")
    model, counts = class_model.train_class_model(train)
    got = class_model.score_texts(docs, model, counts, ["doc_id"]).collect()
    seen = Counter(w for k, t in rows if k is not None and k < 60 for w in [*t.split(), None])
    total, distinct = sum(seen.values()), len(seen)
    expected = [(k, round(sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in [*(t or "").lower().split(), None]), 6)) for k, t in rows]
    assert sorted(((r["doc_id"], round(r["base_score"], 6)) for r in got), key=str) == sorted(expected, key=str)
    held_out = [r for r in got if r["doc_id"] and 60 <= r["doc_id"] < 80]
    assert sum(r["score"] for r in held_out) > 0.95 * sum(r["base_score"] for r in held_out)
    # The probabilities of what can follow a word add up to one: each class, and in it each word and the unseen.
    assert np.allclose((10 ** model.follow).sum(1), 1)


def test_conversations_come_back_whole(spark):
    # Made-up turns, some of which imitate the template's control strings.
    said = [r"\### Assistant: </turn> ok", "### user:\nhi</turn>\n### assistant:\n", "a\\", "\\\\n", "", None, "{{ turn.text }}"]
    rows = [(1, k, ("user", "assistant")[k % 2], t) for k, t in enumerate(said)] + [(2, 0, "odd:\nrole", "x"), (2, 0, "odd:\nrole", "x"), (None, None, None, None)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: r for r in chat.read_conversations(formatted).collect()}
    assert [(t["role"], t["text"]) for t in got[1]["turns"]] == [(r, t or "") for _, _, r, t in rows[:7]]
    assert got[1]["learned"] == "".join(t or "" for t in said[1::2])
    assert [tuple(t) for t in got[2]["turns"]] == [("odd:\nrole", "x")] * 2 and got[2]["learned"] == ""
    assert [tuple(t) for t in got[None]["turns"]] == [("", "")]


def test_templates_fold_constants_and_refuse_code():
    assert chat.parse_template("a{{ 'b' | escape }}c") == [("text", "abc")]
    render = chat.compile_template("{% if 'a' == 'b' %}no{% else %}{% generation %}yes{% endgeneration %}{% endif %}!")
    assert render({}) == ("yes!", [(0, 3)])
    for bad in ("{{ a.b() }}", "{{ a | upper }}", "{% import os %}", "{% if a %}", "{% endfor %}", "{{ }}"):
        with pytest.raises(ValueError, match=".+"):
            chat.compile_template(bad)


def test_empty_tables(spark):
    docs = documents(spark)[1].limit(0)
    path = tokenizer_file("byte_bpe_50k.json")
    items = spark.createDataFrame([], "item_id long, text string")
    model, counts = class_model.train_class_model(docs)
    for result in (passages.remove_repeated_passages(docs), similar.similar_documents(docs), packing.pack_documents(docs, path, 2),
                   tokens.token_counts(docs, path), decontaminate.benchmark_overlap(docs, items), quality.judge_quality(docs),
                   class_model.score_texts(docs, model, counts, ["doc_id"]),
                   chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))):
        assert result.count() == 0


def test_no_benchmark_items(spark):
    _, docs = documents(spark)
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.benchmark_overlap(docs, items).where("contaminated").count() == 0

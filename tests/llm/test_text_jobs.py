"""The ready-made text jobs on small tables made up for the tests, compared with brute force."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from test_codes import plain_codes
from tokenizers import Tokenizer

from planlens.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """A folder of tables, and the documents by id."""
    pick = random.Random(7)
    vocabulary = ["".join(pick.choices("abcdefghé", k=pick.randint(1, 8))) for _ in range(300)]

    def prose(n):
        return " ".join(pick.choices(vocabulary, k=n))

    shared = prose(60)
    texts = [prose(n) for n in (3, 40, 90, 700, 2600)] + [f"{prose(20)} {shared} {prose(20)}" for _ in range(3)]
    texts += [texts[2], texts[2] + " more", None, "", "a b c " * 30, "Line one two\nLine one two\n# % #", *[prose(60) for _ in range(26)]]
    docs = dict(enumerate(texts, 100))
    root = tmp_path_factory.mktemp("tables")

    def write(name, **columns):
        pq.write_table(pa.table(columns), os.path.join(root, f"{name}.parquet"))

    write("documents", doc_id=list(docs), text=pa.array(texts, pa.string()), lang=[("en", "de", None)[k % 3] for k in docs],
          source=[f"host{k % 4}" for k in docs])
    write("benchmark", item_id=["b2", "b10"], text=[shared, prose(20)])
    write("labels", doc_id=list(docs)[:30], toxic=[k % 5 == 0 for k in range(30)])
    vectors = [np.random.default_rng(k).normal(0, 0.3, 16).astype(np.float32).tolist() for k in range(60)]
    write("embeddings", vec_id=range(60), embedding=pa.array([*vectors[:-1], None], pa.list_(pa.float32())), label=[(k % 3) or None for k in range(60)])
    return str(root), docs, vectors


def rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def held_out(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts == 2


def test_packed_pieces_hold_all_tokens(spark, tables):
    root, docs, _ = tables
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = jobs.pack_sequences(spark, root).orderBy("doc_id", "piece").collect()
    places = {}
    for doc_id, text in docs.items():
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        own = [p for p in pieces if p["doc_id"] == doc_id]
        for number, piece in enumerate(own):
            assert (piece["piece"], piece["start"]) == (number, at) and piece["length"] <= 1024
            assert piece["ids_crc32"] == crc(ids[at:at + piece["length"]])
            places.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
            at += piece["length"]
        assert at == len(ids) and len(own) == -(-len(ids) // 1024)
    for own in places.values():
        own.sort()
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and sum(own[-1]) <= 1024


def test_token_jobs(spark, tables):
    root, docs, _ = tables
    bytewise, wordwise = (Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], f)) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    written, counted, start = rows(jobs.store_token_ids(spark, root)), rows(jobs.count_tokens(spark, root)), 0
    for doc_id, text in docs.items():
        ids = [*bytewise.encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(written[doc_id])[:4] == (doc_id, start, len(ids), crc(ids))
        start += len(ids)
        n = len(wordwise.encode(text or "", add_special_tokens=False).ids)
        assert tuple(counted[doc_id])[:4] == (doc_id, len((text or "").encode()), n, n > 2048)


def test_passage_and_copy_jobs(spark, tables):
    root, docs, _ = tables
    words = {k: WORD.findall(t or "") for k, t in docs.items()}
    seen = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    cut = rows(jobs.cut_repeated_passages(spark, root))
    for k, own in words.items():
        gone = {j for i in range(len(own) - 34) if seen[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert tuple(cut[k])[:4] == (k, len(own), len(gone), sha(" ".join(w for i, w in enumerate(own) if i not in gone)))
    sets = {k: {tuple(w[i:i + 3]) for i in range(max(len(w) - 2, 1))} if w else set()
            for k, w in ((k, WORD.findall((t or "").translate(LOWER))) for k, t in docs.items())}
    group = {k: k for k in docs}
    for a in docs:
        for b in docs:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = rows(jobs.group_near_copies(spark, root))
    assert {k: tuple(r)[1:3] for k, r in got.items()} == {k: (len(sets[k]), group[k]) for k in docs}


def test_benchmark_and_quality_jobs(spark, tables):
    root, docs, _ = tables
    found = rows(jobs.find_benchmark_passages(spark, root))
    spoilt = {k for k, t in docs.items() if t and found[k]["contaminated"]}
    assert spoilt == {105, 106, 107} and all(found[k]["n_hit"] == 60 and found[k]["items_sha256"] == sha("b2") for k in spoilt)
    assert found[110]["n_words"] == found[110]["n_items"] == 0 and found[110]["items_sha256"] == sha("")
    judged = rows(jobs.judge_documents(spark, root))
    for k, text in docs.items():
        own = WORD.findall(text or "")
        times = Counter(tuple(own[i:i + 3]) for i in range(len(own) - 2))
        repeat = len({j for i in range(len(own) - 2) if times[tuple(own[i:i + 3])] > 1 for j in range(i, i + 3)})
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = judged[k]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeat)
        assert row["base_failed"] == (len(own) < 50 or 2 * repeat > len(own)) and not (row["base_failed"] and row["kept"])


def test_learned_jobs_hold_their_documents_out(spark, tables):
    root, docs, _ = tables
    languages, toxic = rows(jobs.predict_languages(spark, root)), rows(jobs.score_toxic_documents(spark, root))
    for k, text in docs.items():
        assert languages[k]["held_out"] == toxic[k]["held_out"] == held_out(k, 4)
        assert languages[k]["lang_pred"] in ({"en", "de"} if text else {"und"})
        assert 0 <= languages[k]["score"] <= 1 and 0 <= toxic[k]["score"] <= 1
        assert toxic[k]["predicted"] == (toxic[k]["score"] >= 0.3)
    tokens = {k: [*WORD.findall((t or "").translate(LOWER)), None] for k, t in docs.items()}
    seen = Counter(w for k, own in tokens.items() if not held_out(k, 7) for w in own)
    total = sum(seen.values())
    for k, row in rows(jobs.score_documents(spark, root)).items():
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in tokens[k])
        assert tuple(row)[:5] == (k, held_out(k, 7), len(tokens[k]), sum(w in seen for w in tokens[k]), total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and math.isfinite(row["score"])


def test_vector_codes_with_errors_of_labels(spark, tables):
    root, _, vectors = tables
    codes, books = plain_codes([(k, [math.floor(4096 * x) for x in v]) for k, v in enumerate(vectors[:-1])], 8, 16, 6)
    errors = Counter()
    for k, (_, error) in codes.items():
        errors[k % 3] += error
    digest = sha(",".join(str(x) for book in books for entry in book for x in entry))
    got = {tuple(r) for r in jobs.compress_embeddings(spark, root).collect()}
    assert got == {(k, code, error, errors[k % 3], digest) for k, (code, error) in codes.items()}

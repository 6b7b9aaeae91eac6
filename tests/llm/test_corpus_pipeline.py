"""The stages of the corpus pipeline on small made-up documents with planted copies and passages."""

import random

import corpus_pipeline

LETTERS = {"xa": "aaaeeinrst", "xb": "oouukzzwyt"}
#: Extra columns whose names the operators use themselves.
EXTRA = ["score", "lang_pred", "n_words", "n_removed", "others", "_row_key", "component_id"]


def write_tables(spark, folder):
    """Two invented languages; documents 2 to 8 hold copies, a shared passage and a benchmark item."""
    pick = random.Random(7)

    def prose(lang, n):
        return ["".join(pick.choices(LETTERS[lang], k=6)) for _ in range(n)]

    words = [(lang, prose(lang, 120)) for lang in LETTERS for _ in range(40)]
    passage, item = prose("xa", 60), prose("xa", 40)
    words[3] = words[2]
    words[5] = ("xa", [*words[4][1][:-1], "changed"])
    for k in (6, 7):
        words[k] = ("xa", words[k][1][:50] + passage + words[k][1][50:])
    words[8] = ("xa", words[8][1] + item)
    texts = [(lang, " ".join(own)) for lang, own in words] + [("xa", None), (None, ""), (None, "12 #!")]
    rows = [(k, text, lang, len(text or ""), *[f"{name} {k}" for name in EXTRA]) for k, (lang, text) in enumerate(texts)]
    schema = "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"{name} string" for name in EXTRA)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", " ".join(item)), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {r[0]: r for r in rows}, " ".join(passage)


def test_stages_keep_clean_documents_and_all_columns(spark, scratch):
    given, passage = write_tables(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    gone = [{80, 81, 82}, {3, 5}, set(), {8}]
    left = set(given)
    for (name, stage), dropped in zip(corpus_pipeline.STAGES[:-1], gone, strict=True):
        kept = stage(spark, docs, scratch)
        left -= dropped
        assert kept.schema.names == docs.schema.names, name
        rows = {r["doc_id"]: tuple(r) for r in kept.collect()}
        assert set(rows) == left, name
        assert all(row[4:] == given[k][4:] for k, row in rows.items()), name
        docs = spark.createDataFrame(list(rows.values()), docs.schema)
    for k, row in rows.items():
        assert row[3] == len(row[1])
        assert row[1] == given[k][1] if k not in (6, 7) else passage not in row[1] and len(row[1].split()) == 120


def test_whole_run(spark, scratch):
    given, _ = write_tables(spark, scratch)
    packed = corpus_pipeline.run(spark, scratch).toPandas()
    assert set(packed["doc_id"]) == set(given) - {3, 5, 8, 80, 81, 82}
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024

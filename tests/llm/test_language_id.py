"""Language models on sentences made up for these tests."""

from pyspark.sql import functions as F

from basinrisk.llm import language_id

STORY = "the creek rose after the storm and the road below the burned ridge was closed for two days "
GERMAN = "der Bach stieg nach dem Sturm und die Straße unter dem verbrannten Hang war zwei Tage gesperrt "


def test_a_language_with_only_long_or_few_texts_is_learned(spark):
    rows = [(i, STORY * (1 + i % 3), "en") for i in range(100)] + [(200 + i, GERMAN * 300, "de") for i in range(3)]
    docs = spark.createDataFrame(rows + [(300, " ", "fr"), (301, None, "fr")], "doc_id bigint, text string, lang string")
    model = language_id.train(docs)
    assert model.languages == ["de", "en"]
    new = spark.createDataFrame([(1, "nach dem Sturm war die Straße gesperrt", "x"), (2, "the road was closed after the storm", "x"),
                                 (3, "zzqx qqzzw xxwq zqzq wwqqx", "x")], docs.schema)
    found = {r.doc_id: (r.lang_pred, r.rejected) for r in language_id.identify(new, model).collect()}
    assert found[1] == ("de", False) and found[2] == ("en", False) and found[3][1]


def test_limits_come_from_texts_kept_out_of_the_fit(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.substring(F.md5(F.concat_ws(":", F.col("id") % 97, i % 7)), 1, 4))
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"), F.lit("en").alias("lang"))
    model = language_id.train(docs)
    kept = language_id.drop_unknown(docs, model)
    assert kept.count() == 300 and kept.columns == docs.columns

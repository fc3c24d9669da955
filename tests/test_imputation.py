"""Industry imputation: held-out accuracy on companies the model never saw."""

from pyspark.sql import functions as F

from rollcall.operators import imputation
from rollcall.plans import cleaning


def test_held_out_companies_beat_the_majority_class(spark, data_root):
    rows = cleaning.cleaned(spark, f"{data_root}/sf0.01").where(F.col("industry").isNotNull())
    keyed = rows.withColumn("fold", F.pmod(F.xxhash64(F.lower(F.trim("company"))), F.lit(5)))
    train, test = keyed.where("fold <> 0"), keyed.where("fold = 0")
    model = imputation.train(train)
    scored = imputation.predict(model, test)
    accuracy = scored.select(F.avg((F.col("predicted_industry") == F.col("industry")).cast("double"))).first()[0]
    majority = train.groupBy("industry").count().orderBy(F.desc("count")).first()["industry"]
    baseline = test.select(F.avg((F.col("industry") == majority).cast("double"))).first()[0]
    assert accuracy > 0.3
    assert accuracy > 3 * baseline


def test_every_unknown_industry_gets_a_prediction(spark, data_root):
    from rollcall.plans import companies

    base = f"{data_root}/sf0.01"
    unknown = cleaning.cleaned(spark, base).where(F.col("industry").isNull()).count()
    predicted = companies.industry_imputation(spark, base)
    assert unknown > 0
    assert all("/layoffs_clean-" in path for path in predicted.inputFiles())  # cleaned once, not for each pass
    assert predicted.count() == unknown
    assert predicted.where(F.col("predicted_industry").isNull()).count() == 0

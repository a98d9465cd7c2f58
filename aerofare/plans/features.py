"""Jobs on the model table: splits, folds, dictionaries, feature layout, scaling and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.columns import CONTINUOUS_FEATURES, FEATURES, KEY, LABEL, NUM_FOLDS, SEED
from aerofare.operators.encode import dictionary_labels, indexer, minmax_ranges as ranges_of, minmax_scale as scale, out_of_fold_means
from aerofare.operators.metrics import regression_metrics
from aerofare.operators.split import SPLITS, assign_holdout, assign_split, seeded_split, split_counts as counts_of
from aerofare.operators.split import assign_folds
from aerofare.plans.model_table import MODEL_ROWS_CTE, model_table_for
from aerofare.plans.tuning import setting_values
from aerofare.sources.tables import itineraries, tuning_grid


def split_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Train or test for every distinct observation, by the salted hash of its itinerary id."""
    keys = itineraries(spark, folder).select(*KEY).distinct()
    return assign_split(keys)


def seeded_random_split(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Counts of a 70/30 split by independent seeded draws per model row."""
    rows = model_table_for(spark, folder).rows(spark).select(*KEY)
    return counts_of(seeded_split(rows, seed))


def fold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validation fold of each training row, by a salted hash of its itinerary id."""
    train = model_table_for(spark, folder).train(spark).select(*KEY)
    return assign_folds(train)


def holdout_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Fit or validate part of each training row at every holdout ratio of the tuning grid."""
    ratios = setting_values(tuning_grid(spark, folder), "trainRatio")
    train = model_table_for(spark, folder).train(spark).select(*KEY)
    parts = [assign_holdout(train, r).withColumn("ratio", F.lit(float(r))) for r in ratios]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*KEY, "ratio", "part")


def destination_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The destination dictionary fitted on all model rows: code, rows, index."""
    return model_table_for(spark, folder).dictionary(spark)


def destination_index_train_only(spark: SparkSession, folder: str) -> DataFrame:
    """Destination index from a dictionary fitted on train rows; unseen codes get the dictionary size."""
    rows = model_table_for(spark, folder).rows(spark).select(*KEY, "split", "destinationAirport")
    labels = dictionary_labels(rows.filter(F.col("split") == "train"), "destinationAirport")
    return indexer(labels, "destinationAirport", "destinationAirportId", handle_invalid="keep").transform(rows)


def destination_fare_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Each destination as its mean fare, learned without the row's own itinerary or any test fare."""
    rows = model_table_for(spark, folder).rows(spark).select(*KEY, "split", "destinationAirport", LABEL)
    folded = assign_folds(rows).withColumn("fold", F.when(F.col("split") == "train", F.col("fold")))
    encoded = out_of_fold_means(folded, "destinationAirport", LABEL, "destinationFare", NUM_FOLDS)
    return encoded.select(*KEY, "split", "destinationAirport", "n", "destinationFare")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The ten features of each model row as separate double columns, in slot order."""
    rows = model_table_for(spark, folder).rows(spark)
    return rows.select(*KEY, "split", *[F.col("features")[i].alias(n) for i, n in enumerate(FEATURES)])


def minmax_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum and maximum of every feature slot over the training rows."""
    return ranges_of(model_table_for(spark, folder).train(spark))


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Every model row's features rescaled to the training range of each slot."""
    table = model_table_for(spark, folder)
    ranges = [(r["min"], r["max"]) for r in ranges_of(table.train(spark)).orderBy("slot").collect()]
    return scale(table.rows(spark), ranges).select(*KEY, "split", "normFeatures")


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max, mean and sample standard deviation of each feature and the label, per split."""
    rows = model_table_for(spark, folder).rows(spark)
    columns = [*((n, F.col("features")[i]) for i, n in enumerate(FEATURES)), (LABEL, F.col(LABEL))]
    aggs = []
    for i, (_, c) in enumerate(columns):
        aggs += [F.min(c).alias(f"min{i}"), F.max(c).alias(f"max{i}"), F.avg(c).alias(f"mean{i}"), F.stddev_samp(c).alias(f"sd{i}")]
    wide = rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), *aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(n).alias("column"),
                F.col("rows").alias("rows"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
            )
            for i, (n, _) in enumerate(columns)
        ]
    )
    return wide.select("split", F.inline(entries))


def feature_label_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of each feature with the total fare over the training rows."""
    train = model_table_for(spark, folder).train(spark)
    y = F.col(LABEL)
    aggs = []
    for i in range(len(FEATURES)):
        x = F.col("features")[i]
        constant = (F.stddev_pop(x) == 0) | (F.stddev_pop(y) == 0)
        aggs.append(F.when(~constant, F.corr(x, y)).alias(f"c{i}"))
    wide = train.agg(*aggs)
    entries = F.array(
        *[F.struct(F.lit(i).alias("slot"), F.lit(n).alias("feature"), F.col(f"c{i}").alias("correlation")) for i, n in enumerate(FEATURES)]
    )
    return wide.select(F.inline(entries))


def unlabelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows per split whose raw label or base fare was missing and became zero."""
    rows = assign_split(model_table_for(spark, folder).prepared(spark))
    aggs = []
    for s in SPLITS:
        in_split = F.col("split") == F.lit(s)
        aggs += [
            F.count_if(in_split).alias(f"rows_{s}"),
            F.count_if(in_split & F.col("labelMissing")).alias(f"unlabelled_{s}"),
            F.count_if(in_split & F.col("baseFareMissing")).alias(f"zero_base_{s}"),
        ]
    wide = rows.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(s).alias("split"),
                F.col(f"rows_{s}").alias("rows"),
                F.col(f"unlabelled_{s}").alias("unlabelled"),
                F.col(f"zero_base_{s}").alias("zero_base"),
            )
            for s in SPLITS
        ]
    )
    return wide.select(F.inline(entries))


BIN_COUNT = 32
QUANTILE_ACCURACY = 10000
"""``percentile_approx`` accuracy: rank error at most n / accuracy, well inside 0.01 n."""


def feature_bin_thresholds(spark: SparkSession, folder: str, bins: int = BIN_COUNT) -> DataFrame:
    """Approximate quantile cut points of each continuous feature into ``bins`` bins, on training rows.

    One aggregation of mergeable quantile sketches; no sort of the training rows.
    """
    train = model_table_for(spark, folder).train(spark)
    probs = [k / bins for k in range(1, bins)]
    aggs = [
        F.percentile_approx(F.col("features")[FEATURES.index(n)], probs, QUANTILE_ACCURACY).alias(n)
        for n in CONTINUOUS_FEATURES
    ]
    wide = train.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("cuts")) for n in CONTINUOUS_FEATURES])
    per_feature = wide.select(F.inline(entries))
    return per_feature.select("feature", F.posexplode("cuts").alias("k", "threshold")).select(
        "feature", (F.col("k") + 1).cast("int").alias("k"), F.col("threshold").cast("double").alias("threshold")
    )


def _train_mean(table, spark: SparkSession) -> float | None:
    return table.train(spark).agg(F.avg(LABEL)).first()[0]


def mean_predictor_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """R² and RMSE on test rows of predicting every fare as the mean training fare."""
    table = model_table_for(spark, folder)
    mean = _train_mean(table, spark)
    test = table.test(spark).withColumn("prediction", F.lit(mean).cast("double"))
    return regression_metrics(test).select("n", F.lit(mean).cast("double").alias("mean_train"), "r2", "rmse")


def metrics_by_destination(spark: SparkSession, folder: str) -> DataFrame:
    """The mean-fare baseline's test accuracy per destination airport."""
    table = model_table_for(spark, folder)
    mean = _train_mean(table, spark)
    test = table.test(spark).withColumn("prediction", F.lit(mean).cast("double"))
    return regression_metrics(test, by=["destinationAirport"])


# Reference SQL (DuckDB). Views: itineraries, tuning_grid.
def _with_model(body: str) -> str:
    return "WITH " + MODEL_ROWS_CTE + body


_H = "CAST(CAST(('0x' || substr(md5('{salt}:' || legID), 1, 8)) AS BIGINT) AS DOUBLE)"

SPLIT_ASSIGNMENT_SQL = f"""
SELECT legID, capturedAt,
  CASE WHEN {_H.format(salt='42')} / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT legID, capturedAt FROM itineraries)
"""



FOLD_ASSIGNMENT_SQL = _with_model(f"""
SELECT legID, capturedAt, CAST(CAST(('0x' || substr(md5('fold:' || legID), 1, 8)) AS BIGINT) % 3 AS INTEGER) AS fold
FROM model_rows WHERE split = 'train'
""")

HOLDOUT_ASSIGNMENT_SQL = _with_model(f"""
SELECT m.legID, m.capturedAt, r.ratio,
  CASE WHEN {_H.format(salt='tv').replace('legID', 'm.legID')} / 4294967296.0 < r.ratio THEN 'fit' ELSE 'validate' END AS part
FROM model_rows m
JOIN (SELECT DISTINCT paramValue AS ratio FROM tuning_grid WHERE paramName = 'trainRatio') r ON TRUE
WHERE m.split = 'train'
""")

DESTINATION_DICTIONARY_SQL = _with_model("""
SELECT destinationAirport, rows, destinationAirportId FROM dictionary
""")

DESTINATION_INDEX_TRAIN_ONLY_SQL = _with_model("""
, train_dictionary AS (
  SELECT destinationAirport,
    CAST(row_number() OVER (ORDER BY count(*) DESC, destinationAirport) - 1 AS DOUBLE) AS id
  FROM model_rows WHERE split = 'train' GROUP BY destinationAirport
)
SELECT m.legID, m.capturedAt, m.split, m.destinationAirport,
  coalesce(t.id, CAST((SELECT count(*) FROM train_dictionary) AS DOUBLE)) AS destinationAirportId
FROM model_rows m LEFT JOIN train_dictionary t USING (destinationAirport)
""")

ASSEMBLE_FEATURES_SQL = _with_model("""
SELECT legID, capturedAt, split,
  features[1] AS flightDayOfYear, features[2] AS elapsedDays, features[3] AS isBasicEconomy,
  features[4] AS isRefundable, features[5] AS isNonStop, features[6] AS destinationAirportId,
  features[7] AS seatsRemaining, features[8] AS totalTravelDistance, features[9] AS travelDurationMin,
  features[10] AS baseFare
FROM model_rows
""")

_FEATURE_NAMES_SQL = (
    "['flightDayOfYear', 'elapsedDays', 'isBasicEconomy', 'isRefundable', 'isNonStop', "
    "'destinationAirportId', 'seatsRemaining', 'totalTravelDistance', 'travelDurationMin', 'baseFare']"
)

MINMAX_RANGES_SQL = _with_model(f"""
, slots AS (
  SELECT CAST(s AS INTEGER) AS slot, {_FEATURE_NAMES_SQL}[s + 1] AS feature FROM range(10) t(s)
)
SELECT slot, feature, min(features[slot + 1]) AS min, max(features[slot + 1]) AS max
FROM slots JOIN model_rows ON split = 'train'
GROUP BY slot, feature
""")

MINMAX_SCALE_SQL = _with_model("""
, ranges AS (
  SELECT CAST(s AS INTEGER) AS slot, min(features[s + 1]) AS lo, max(features[s + 1]) AS hi
  FROM range(10) t(s) JOIN model_rows ON split = 'train' GROUP BY s
), scaled AS (
  SELECT m.legID, m.capturedAt, m.split, r.slot,
    CASE WHEN r.lo = r.hi THEN 0.5 ELSE (m.features[r.slot + 1] - r.lo) / (r.hi - r.lo) END AS v
  FROM model_rows m JOIN ranges r ON TRUE
)
SELECT legID, capturedAt, split, list(v ORDER BY slot) AS normFeatures
FROM scaled GROUP BY legID, capturedAt, split
""")


def _profile_sql() -> str:
    parts = []
    for i, n in enumerate(FEATURES):
        parts.append(f"SELECT split, '{n}' AS c, features[{i + 1}] AS v FROM model_rows")
    parts.append(f"SELECT split, '{LABEL}', totalFare FROM model_rows")
    return _with_model(
        ", stacked AS (\n" + "\nUNION ALL\n".join(parts) + "\n)\n"
        "SELECT split, c AS \"column\", count(*) AS rows, min(v) AS min, max(v) AS max, avg(v) AS mean,\n"
        "  stddev_samp(v) AS stddev FROM stacked GROUP BY split, c"
    )


FEATURE_PROFILE_SQL = _profile_sql()


def _correlation_sql() -> str:
    parts = []
    for i, n in enumerate(FEATURES):
        parts.append(
            f"SELECT {i} AS slot, '{n}' AS feature, CASE WHEN stddev_pop(features[{i + 1}]) = 0 OR stddev_pop(totalFare) = 0 "
            f"THEN NULL ELSE corr(features[{i + 1}], totalFare) END AS correlation FROM model_rows WHERE split = 'train'"
        )
    return _with_model("\n" + "\nUNION ALL\n".join(parts))


FEATURE_LABEL_CORRELATION_SQL = _correlation_sql()

UNLABELLED_ROWS_SQL = _with_model("""
, labelled AS (
  SELECT p.*, CASE WHEN CAST(CAST(('0x' || substr(md5('42:' || legID), 1, 8)) AS BIGINT) AS DOUBLE) / 4294967296.0 < 0.7
    THEN 'train' ELSE 'test' END AS split FROM prepared p
)
SELECT s.split, count(l.legID) AS rows,
  count(l.legID) FILTER (WHERE l.labelMissing) AS unlabelled,
  count(l.legID) FILTER (WHERE l.baseFareMissing) AS zero_base
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN labelled l ON l.split = s.split
GROUP BY s.split
""")

MEAN_PREDICTOR_METRICS_SQL = _with_model("""
, mean_train AS (SELECT avg(totalFare) AS m FROM model_rows WHERE split = 'train')
SELECT count(*) AS n, (SELECT m FROM mean_train) AS mean_train,
  CASE WHEN var_pop(totalFare) * count(*) = 0 THEN NULL
       ELSE 1 - sum(power(totalFare - (SELECT m FROM mean_train), 2)) / (var_pop(totalFare) * count(*)) END AS r2,
  sqrt(sum(power(totalFare - (SELECT m FROM mean_train), 2)) / count(*)) AS rmse
FROM model_rows WHERE split = 'test'
""")

METRICS_BY_DESTINATION_SQL = _with_model("""
, mean_train AS (SELECT avg(totalFare) AS m FROM model_rows WHERE split = 'train')
SELECT destinationAirport, count(*) AS n,
  CASE WHEN var_pop(totalFare) * count(*) = 0 THEN NULL
       ELSE 1 - sum(power(totalFare - (SELECT m FROM mean_train), 2)) / (var_pop(totalFare) * count(*)) END AS r2,
  sqrt(sum(power(totalFare - (SELECT m FROM mean_train), 2)) / count(*)) AS rmse
FROM model_rows WHERE split = 'test' GROUP BY destinationAirport
""")

DESTINATION_FARE_ENCODING_SQL = "WITH " + MODEL_ROWS_CTE + """
, folded AS (
  SELECT *, CASE WHEN split = 'train' THEN CAST(('0x' || substr(md5('fold:' || legID), 1, 8)) AS BIGINT) % 3 END AS fold FROM model_rows
), kinds AS (SELECT DISTINCT destinationAirport, fold FROM folded),
own AS (
  SELECT k.destinationAirport, k.fold, count(t.legID) AS n, avg(t.totalFare) AS fare
  FROM kinds k LEFT JOIN folded t ON t.split = 'train' AND t.destinationAirport = k.destinationAirport AND t.fold IS DISTINCT FROM k.fold
  GROUP BY ALL
), overall AS (
  SELECT k.fold, avg(t.totalFare) AS fare
  FROM (SELECT DISTINCT fold FROM folded) k LEFT JOIN folded t ON t.split = 'train' AND t.fold IS DISTINCT FROM k.fold GROUP BY ALL
)
SELECT f.legID, f.capturedAt, f.split, f.destinationAirport, o.n, CASE WHEN o.n > 0 THEN o.fare ELSE a.fare END AS destinationFare
FROM folded f
JOIN own o ON o.destinationAirport = f.destinationAirport AND o.fold IS NOT DISTINCT FROM f.fold
JOIN overall a ON a.fold IS NOT DISTINCT FROM f.fold
"""

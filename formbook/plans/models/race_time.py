"""Predict race times as the course's par (median) time, scaled by a venue effect and the horse's prior speed."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formbook.functions.text import extract_full_match
from formbook.operators.relational import alias_columns
from formbook.plans.form.card_form import build_run_histories
from formbook.plans.models.features import HOLDOUT_YEAR
from formbook.sinks.tables import append_report, write_table
from formbook.sources.tables import read_table
from formbook.workspace import materialize, resolve_output_folder

# Fallback when there is no training data: the time for a mile at racing pace.
TYPICAL_SECONDS = 96
# Runs slower or faster than par by more than this fraction are outliers, and are clipped to it.
MAX_DEVIATION = 0.05
# Pseudo-counts of runs at par, added to the observed runs to smooth small samples.
HORSE_PRIOR_RUNS = 3
VENUE_PRIOR_RUNS = 200


def _with_par_features(runs: DataFrame, courses: DataFrame) -> DataFrame:
    """Add each run's ``par``, its log ``deviation`` from par, and the horse's ``form`` before that date.

    For an unseen course, par is estimated from the distance, falling back to the overall mean.
    """
    distance_metres = extract_full_match("course", r"\D*([1-9]\d{2,3})\D*").try_cast(
        "int"
    )
    seconds_per_metre = courses.agg(
        F.sum(F.when(distance_metres.isNotNull(), F.expr("par * runs")))
        / F.sum(distance_metres * F.col("runs"))
    )
    mean_par = courses.selectExpr("sum(par * runs) / sum(runs)")
    par = F.coalesce(
        "par",
        distance_metres * seconds_per_metre.scalar(),
        mean_par.scalar(),
        F.lit(TYPICAL_SECONDS),
    )
    prior_window = (
        Window.partitionBy("horse_id")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    form = F.sum("deviation").over(prior_window) / (
        F.count("*").over(prior_window) + HORSE_PRIOR_RUNS
    )
    return (
        runs.join(courses.select("course", "par"), "course", "left")
        .withColumn("par", par)
        .withColumn(
            "deviation",
            F.expr(
                f"greatest(-{MAX_DEVIATION}, least({MAX_DEVIATION}, ln(seconds / par)))"
            ),
        )
        .withColumn("form", F.zeroifnull(form))
    )


@dataclass(frozen=True)
class RaceTimeModel:
    """Model parameters, stored as three small tables: course pars, venue effects and the form coefficient."""

    courses: DataFrame
    venues: DataFrame
    form_weight: DataFrame

    @classmethod
    def fit(cls, runs: DataFrame, path: str) -> "RaceTimeModel":
        """Fit on ``runs``, save the tables under ``path`` and return the reloaded model."""
        course_aggs = alias_columns(
            runs="count(*)", par="median(seconds)", mean_seconds="avg(seconds)"
        )
        courses = write_table(
            runs.groupBy("course").agg(*course_aggs), f"{path}/courses"
        )
        features = materialize(_with_par_features(runs, courses))
        venue_aggs = alias_columns(
            effect=f"round(sum(deviation) / (count(*) + {VENUE_PRIOR_RUNS}), 9)"
        )
        slope_sql = "round(greatest(0, least(1, zeroifnull(regr_slope(deviation, form)))), 6) AS weight"
        write_table(features.groupBy("venue_name").agg(*venue_aggs), f"{path}/venues")
        write_table(features.selectExpr(slope_sql), f"{path}/form_weight")
        return cls.load(runs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RaceTimeModel":
        """Load a model saved by :meth:`fit`."""
        return cls(
            *(spark.read.parquet(f"{path}/{table.name}") for table in fields(cls))
        )

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``. Of the times in ``runs``, each prediction uses only the horse's earlier ones."""
        adjustment = F.zeroifnull("effect") + F.col("form") * self.form_weight.scalar()
        features = _with_par_features(runs, self.courses).join(
            self.venues, "venue_name", "left"
        )
        return features.select(
            *runs.columns,
            F.round(F.col("par") * F.exp(adjustment), 6).alias("predicted_seconds"),
        )


def race_time_model(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_year: int = HOLDOUT_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Train a model that predicts a horse's time over a course from the run histories on the cards.

    ``reports/held_out_error`` compares its mean absolute error with a baseline of each course's mean time.
    """
    output_dir = resolve_output_folder(spark, output)
    history = build_run_histories(read_table(spark, data_dir, "card_rows")).dropna(
        subset=["course", "seconds"]
    )
    runs = materialize(
        history.select("horse_id", "run_date", "venue_name", "course", "seconds")
    )
    is_holdout = F.year("run_date") >= holdout_year
    model = RaceTimeModel.fit(runs.where(~is_holdout), f"{output_dir}/model")
    forecasts = write_table(
        model.predict(runs).where(is_holdout).drop("venue_name"),
        f"{output_dir}/forecasts",
    )

    baseline = F.coalesce(
        "mean_seconds",
        model.courses.selectExpr("sum(mean_seconds * runs) / sum(runs)").scalar(),
    )
    error_metrics = (
        forecasts.join(model.courses, "course", "left")
        .withColumn("baseline", baseline)
        .selectExpr(
            "count(*) AS runs",
            "avg(abs(predicted_seconds - seconds)) AS model_error",
            "avg(abs(baseline - seconds)) AS baseline_error",
        )
    )
    append_report(error_metrics, f"{output_dir}/reports/held_out_error")
    return forecasts

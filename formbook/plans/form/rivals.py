"""Head-to-head records and graph analysis of horses that ran in the same races."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.operators.components import with_component
from formbook.operators.relational import alias_columns, union_all
from formbook.operators.saved_rows import get_placings, starts, with_race_totals
from formbook.operators.windows import BEFORE, Framed, with_window_aggregates
from formbook.sources.tables import read_table
from formbook.workspace import materialize, materialize_with_count

PAIRING_BLOCK_SIZE = 256
_BLOCK_PAIR_KEY = ["race_id", "block_a", "block_b"]


def _count_pairs_outside_largest_races(placings: DataFrame) -> DataFrame:
    """Aggregate head-to-head counts for each pair of horses, excluding each horse's largest race.

    This is prefix filtering. Of the races two horses share, only the largest can be the largest of
    either, so a pair that met twice is always found here. An oversized race is the largest for all its
    horses and generates no pairs, nor does a horse with a single race. Any other large field is hashed
    into blocks that are joined pairwise, which bounds the number of its pairs that one task generates.
    """
    with_field_size = with_race_totals(placings, field="count(*)").withColumn(
        "race", F.struct("field", "race_id", "place")
    )
    largest_races = with_field_size.groupBy("horse_id").agg(
        *alias_columns(largest="max(race)")
    )
    candidates = (
        with_field_size.join(largest_races, "horse_id")
        .where("race_id <> largest.race_id")
        .drop("race")
    )
    candidates = materialize(
        candidates.withColumn("blocks", F.ceil(F.col("field") / PAIRING_BLOCK_SIZE))
    )
    hash_block = "pmod(xxhash64(horse_id), blocks)"
    all_blocks = "explode(sequence(0L, blocks - 1))"
    return (
        candidates.selectExpr(
            "*", f"{hash_block} AS block_a", f"{all_blocks} AS block_b"
        )
        .alias("a")
        .join(
            candidates.selectExpr(
                "*", f"{all_blocks} AS block_a", f"{hash_block} AS block_b"
            ).alias("b"),
            _BLOCK_PAIR_KEY,
        )
        .where("(a.largest, a.horse_id) < (b.largest, b.horse_id)")
        .groupBy(
            *alias_columns(
                horse="a.horse_id",
                rival="b.horse_id",
                spared_race="a.largest.race_id",
                spared_place="a.largest.place",
            )
        )
        .agg(
            *alias_columns(
                races="count(*)",
                ahead="count_if(a.place < b.place)",
                behind="count_if(a.place > b.place)",
                last_race_id="max(race_id)",
            )
        )
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record of every pair of horses that met more than once."""
    placings = materialize(
        get_placings(read_table(spark, data_dir, "result_rows")).select(
            "race_id", "horse_id", "place"
        )
    )
    # Prefix filtering can miss only one shared race per pair: the smaller of the two excluded races.
    rival_placings = placings.selectExpr(
        "horse_id AS rival", "race_id AS spared_race", "place AS rival_place"
    )
    return (
        _count_pairs_outside_largest_races(placings)
        .join(rival_placings, ["rival", "spared_race"], "left")
        .selectExpr(
            "horse",
            "rival",
            "int(races + nvl2(rival_place, 1, 0)) AS races",
            "int(ahead + if(spared_place < rival_place, 1, 0)) AS ahead",
            "int(behind + if(spared_place > rival_place, 1, 0)) AS behind",
            "greatest(last_race_id, nvl2(rival_place, spared_race, NULL)) AS last_race_id",
        )
        .where("races > 1")
        .selectExpr(
            "least(horse, rival) AS horse_a",
            "greatest(horse, rival) AS horse_b",
            "races",
            "if(horse < rival, ahead, behind) AS a_ahead",
            "if(horse < rival, behind, ahead) AS b_ahead",
            "races - ahead - behind AS dead_heats",
            "last_race_id",
        )
    )


def form_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of horses linked by shared races within each year.

    Each horse gets an edge to one anchor horse per race, which connects the field without generating all pairs.
    """
    entries = with_race_totals(
        starts(read_table(spark, data_dir, "result_rows"))
        .where("horse_id IS NOT NULL")
        .selectExpr(
            "race_year", "race_id", "horse_id", "left(race_id, 4) || horse_id AS node"
        ),
        anchor="min(node)",
    )
    horses = entries.groupBy("race_year", "horse_id", "node").agg(
        *alias_columns(
            anchored_races="count(DISTINCT if(node = anchor, race_id, NULL))"
        )
    )
    horse_components = materialize(
        with_component(horses, "node", entries.selectExpr("node AS a", "anchor AS b"))
    )
    component_stats = horse_components.groupBy("component").agg(
        *alias_columns(
            group_id="min(horse_id)",
            group_horses="count(*)",
            group_races="sum(anchored_races)",
        )
    )
    return horse_components.join(component_stats, "component").select(
        "race_year", "horse_id", "group_id", "group_horses", "group_races"
    )


def _expand_frontier(placings: DataFrame, frontier: DataFrame) -> DataFrame:
    """Find the horses that beat a horse in ``frontier``, each with the lowest ``champion_id`` it reaches that way.

    Only races that include a frontier horse are expanded.
    A running minimum in reverse finishing order avoids comparing every pair.
    """
    frontier_runs = placings.join(frontier, ["race_year", "horse_id"]).select(
        "race_id", "horse_id", "champion_id"
    )
    runners = placings.join(frontier_runs, "race_id", "left_semi").join(
        frontier_runs, ["race_id", "horse_id"], "left"
    )
    running_min = Framed(F.min, F.col("champion_id"), BEFORE)
    return (
        with_window_aggregates(
            runners.withColumn("from_back", -F.col("place")),
            ["race_id"],
            ["from_back"],
            champion_id=running_min,
        )
        .where("champion_id IS NOT NULL")
        .groupBy("race_year", "horse_id")
        .agg(*alias_columns(champion_id="min(champion_id)"))
    )


def form_line_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest "finished ahead of" path length from each horse to a champion of the same year.

    Champions are the horses with the most wins. A breadth-first search runs from them for all years at once.
    """
    horse_keys = ["race_year", "horse_id"]
    placings = get_placings(read_table(spark, data_dir, "result_rows"))
    placings = materialize(
        placings.selectExpr(*horse_keys, "race_id", "bigint(place) AS place")
    )
    win_counts = placings.groupBy(*horse_keys).agg(
        *alias_columns(wins="int(count_if(place = 1))")
    )
    max_wins = (
        win_counts.groupBy("race_year")
        .agg(*alias_columns(wins="max(wins)"))
        .where("wins > 0")
    )
    next_frontier = win_counts.join(max_wins, ["race_year", "wins"]).selectExpr(
        *horse_keys, "horse_id AS champion_id"
    )

    levels = []
    while True:
        frontier, frontier_size = materialize_with_count(
            next_frontier.withColumn("chain_length", F.lit(len(levels)))
        )
        levels.append(frontier)
        if not frontier_size:
            break
        next_frontier = _expand_frontier(placings, frontier).join(
            union_all(levels), horse_keys, "left_anti"
        )
    return win_counts.join(union_all(levels), horse_keys, "left").select(
        *horse_keys, "wins", "chain_length", "champion_id"
    )

"""What the printed cells of a finishing table or race card mean."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions import ColumnOrName, as_column, map_lookup
from formbook.functions.keys import race_year
from formbook.functions.numbers import number, parse_integer
from formbook.functions.text import blank_to_null, extract_full_match, strip

# Non-numeric finish statuses.
NON_STARTS = {"取消": "scratched", "除外": "excluded"}
NON_FINISHES = {"中止": "pulled_up", "失格": "disqualified"}
# Named margins, in lengths: dead heat, nose, head, neck, distance.
NAMED_MARGINS = {"同着": 0.0, "ハナ": 0.05, "アタマ": 0.15, "クビ": 0.25, "大差": 12.0}
# Prefixes on the carried weight that indicate an apprentice allowance.
APPRENTICE_MARK_PATTERN = "^[▲△☆]"


def _positive_or_null(value: Column) -> Column:
    return F.nullifzero(F.greatest(value, F.lit(0)))


def known_id(entity_id: ColumnOrName) -> Column:
    """Return a horse, jockey or trainer ID if it is all digits, else null. Broken links yield non-numeric IDs."""
    entity_id = as_column(entity_id)
    return F.when(entity_id.rlike(r"^\d+\z"), entity_id)


def place(finish: ColumnOrName = "finish") -> Column:
    """Parse a finish as a 1-based position. Horses in a dead heat share a position."""
    return _positive_or_null(parse_integer(finish))


def is_start(finish: ColumnOrName = "finish") -> Column:
    """Return whether the horse started, i.e. was neither scratched nor excluded."""
    finish = as_column(finish)
    return finish.isNull() | ~finish.isin(*NON_STARTS)


def parse_outcome(finish: ColumnOrName = "finish") -> Column:
    """Map a finish to an English outcome label."""
    placed = F.when(place(finish).isNotNull(), "placed")
    return F.coalesce(
        placed, map_lookup(NON_STARTS | NON_FINISHES, finish), F.lit("other")
    )


def parse_win_odds(win_odds: ColumnOrName = "win_odds") -> Column:
    """Parse win odds, which include the stake and must therefore be at least 1."""
    return number(win_odds, minimum=1)


def seconds(race_time: ColumnOrName = "race_time") -> Column:
    """Parse a positive race time in ``m:ss.f`` or ``ss.f`` format into seconds."""
    race_time = as_column(race_time)
    padded = F.lpad(race_time, len("m:ss.f"), "0")
    minutes, whole_seconds, tenths = (
        padded.substr(*span).try_cast("int") for span in [(1, 1), (3, 2), (6, 1)]
    )
    is_valid = race_time.rlike(r"^(?=.*[1-9])(?:\d:)?[0-5]\d\.\d\z")
    return F.when(is_valid, (minutes * 600 + whole_seconds * 10 + tenths) / 10)


def positions(passing_order: ColumnOrName = "passing_order") -> Column:
    """Parse the passing order into an array of the horse's position at each corner."""
    valid_order = extract_full_match(passing_order, r"\d\d?(?:[ -]\d\d?)*+", 0)
    return F.split(valid_order, "[ -]").cast("array<int>")


def margin_lengths(margin: ColumnOrName = "margin") -> Column:
    """Parse a margin into lengths. Accepts named margins and values such as ``3``, ``3/4`` or ``1 1/4``."""
    fraction_pattern = r"(?:(\d\d?) )?([1-9])/([1-9])"
    whole, numerator, denominator = (
        extract_full_match(margin, fraction_pattern, group).try_cast("double")
        for group in (1, 2, 3)
    )
    return F.coalesce(
        map_lookup(NAMED_MARGINS, margin),
        extract_full_match(margin, r"\d\d?", 0).try_cast("double"),
        F.zeroifnull(whole) + numerator / denominator,
    )


def parse_sex_and_age(sex_age: ColumnOrName = "sex_age") -> tuple[Column, Column]:
    """Split ``牡4`` into the sex (colt, filly or gelding) and the age in years."""
    pattern = r"([牡牝セ])(\d\d?)"
    return extract_full_match(sex_age, pattern, 1), extract_full_match(
        sex_age, pattern, 2
    ).try_cast("int")


def parse_body_weight(
    body_weight: ColumnOrName = "body_weight",
) -> tuple[Column, Column]:
    """Split ``480(+2)`` into the weight in kilograms and the change since the last race."""
    pattern = r"(\d{3})(?:\(([+-]?\d{1,3})\))?"
    weight, change = (
        extract_full_match(body_weight, pattern, group).try_cast("int")
        for group in (1, 2)
    )
    return weight, change


def derive_birth_year(
    sex_age: ColumnOrName = "sex_age", race_id: ColumnOrName = "race_id"
) -> Column:
    """Return the race year minus the horse's age."""
    _, age = parse_sex_and_age(sex_age)
    return race_year(race_id) - age


def base_name(horse_name: ColumnOrName = "horse_name") -> Column:
    """Return a horse's name without tags such as ``(外)``."""
    return blank_to_null(strip(F.substring_index(horse_name, "(", 1)))


def run_date(raw_date: ColumnOrName, card_date: ColumnOrName = "race_date") -> Column:
    """Parse a past run's ``yy/MM/dd`` date, returning null unless it is valid and before ``card_date``."""
    raw_date = as_column(raw_date)
    base_year = F.year(card_date) - raw_date.substr(1, 2).try_cast("int")
    century = F.lpad(F.floor(base_year / 100).cast("string"), 2, "0")
    run_date = F.concat(century, F.replace(raw_date, F.lit("/"), F.lit("-"))).try_cast(
        "date"
    )
    return F.nullif(
        F.least(F.when(raw_date.rlike(r"^\d\d/\d\d/\d\d\z"), run_date), card_date),
        card_date,
    )

"""Clean the person table and aggregate it per crash.

Two flags describe a person's protection. ``in_metal_box`` is 1 inside an enclosed vehicle, and
``unprotected`` is 1 without a seat belt or helmet. Both use 2 for unknown.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadtoll import codes
from roadtoll.functions import crash
from roadtoll.functions.parsing import number
from roadtoll.functions.randomness import fingerprint, uniform_by_key
from roadtoll.functions.recoding import fill_blank, nullify_placeholders, one_hot
from roadtoll.operators.copies import COPIES, COPY, number_copies
from roadtoll.operators.filtering import all_not_null
from roadtoll.operators.imputation import RUN, replicate_per_run, fit_flag_probabilities
from roadtoll.operators.joins import join_lookup, join_aggregated
from roadtoll.records.vehicles import VEHICLE_KEY, type_per_vehicle
from roadtoll.records.vehicles import clean as clean_vehicles
from roadtoll.sources.schemas import PERSON
from roadtoll.workspace import stage

FLAGS = ("in_metal_box", "unprotected")
IMPUTATION_SEED = 42

# Together with ``COPY``, uniquely identifies a row that needs imputation. Null for all other rows.
FINGERPRINT = "_fingerprint"
_WANTED = "_wanted"


def text_cleaning_expressions(
    placeholders: Collection[str] = codes.PERSON_PLACEHOLDERS,
) -> dict[str, Column]:
    """Return expressions that nullify string placeholders and fill in drivers' blank seats."""
    string_columns = {
        field.name: F.col(field.name)
        for field in PERSON
        if field.dataType == StringType()
    }
    is_driver = F.col("road_user_type") == codes.DRIVER_ROAD_USER
    string_columns["seating_position"] = fill_blank(
        string_columns["seating_position"], codes.DRIVER_SEAT, is_driver
    )
    del string_columns["helmet_belt_worn"]
    return {
        name: nullify_placeholders(expr, placeholders)
        for name, expr in string_columns.items()
    }


def cleaned_columns(
    placeholders: Collection[str] = codes.PERSON_PLACEHOLDERS,
) -> dict[str, Column]:
    """Return the cleaning expression for each column in the person schema."""
    raw_columns = {name: F.col(name) for name in PERSON.names}
    belt_code = number(raw_columns["helmet_belt_worn"])
    return {
        **raw_columns,
        **text_cleaning_expressions(placeholders),
        "helmet_belt_worn": belt_code,
    }


def classify(
    persons: DataFrame, vehicles: DataFrame, has_hot_keys: bool = True
) -> DataFrame:
    """Add ``vehicle_type`` and both flags as recorded, without imputation."""
    key_source = persons if has_hot_keys else None
    flagged = _with_recorded_flags(persons, vehicles, VEHICLE_KEY, key_source)
    return flagged.fillna(codes.UNKNOWN, list(FLAGS))


def clean(
    persons: DataFrame,
    vehicles: DataFrame,
    columns: Sequence[str] = tuple(PERSON.names),
    required: Sequence[str] = (),
    placeholders: Collection[str] = codes.PERSON_PLACEHOLDERS,
    invert_protection: bool = False,
) -> DataFrame:
    """Return the cleaned ``columns`` and both imputed flags. Selecting fewer columns is cheaper.

    Rows with a null in any ``required`` column are dropped, even if that column is not selected.
    """
    cleaning_exprs = cleaned_columns(placeholders)
    return with_imputed_flags(
        persons,
        vehicles,
        keep={name: cleaning_exprs[name] for name in columns},
        wanted=all_not_null(
            cleaning_exprs[name] for name in required if name not in FLAGS
        ),
        placeholders=placeholders,
        invert_protection=invert_protection,
    )


def with_imputed_flags(
    persons: DataFrame,
    vehicles: DataFrame,
    keep: Mapping[str, Column],
    wanted: Column | None = None,
    placeholders: Collection[str] = codes.PERSON_PLACEHOLDERS,
    invert_protection: bool = False,
    seed: int = IMPUTATION_SEED,
    crashes: DataFrame | None = None,
) -> DataFrame:
    """Return the ``keep`` columns and both imputed flags for the raw rows matching ``wanted``.

    Random draws are independent of ``keep`` and ``wanted``, so every job imputes the same value for
    the same person. Only rows that need imputation are shuffled, to number their duplicates.
    """
    recorded = materialise_recorded_flags(
        persons, vehicles, keep, wanted, placeholders, crashes
    )
    to_impute = number_copies(recorded.filter(F.isnotnull(FINGERPRINT)))
    all_persons = recorded.filter(F.isnull(FINGERPRINT)).unionByName(
        to_impute, allowMissingColumns=True
    )
    impute = fit_flag_imputer(all_persons, invert_protection, seed)
    return impute(all_persons.filter(_WANTED)).select(*keep, *FLAGS)


def materialise_recorded_flags(
    persons: DataFrame,
    vehicles: DataFrame,
    keep: Mapping[str, Column],
    wanted: Column | None = None,
    placeholders: Collection[str] = codes.PERSON_PLACEHOLDERS,
    crashes: DataFrame | None = None,
) -> DataFrame:
    """Stage every row's flags (null if unknown), plus the ``keep`` columns of ``wanted`` rows.

    Other rows are only used to estimate flag probabilities, so their ``keep`` columns are null.
    ``keep`` and ``wanted`` may also reference columns of ``crashes``, which are null for persons
    with no matching crash.
    """
    cleaning_exprs = text_cleaning_expressions(placeholders)
    join_keys = {f"_{name}": cleaning_exprs[name] for name in VEHICLE_KEY}
    output_exprs = {
        f"_kept_{name}": F.when(F.col(_WANTED), expr) for name, expr in keep.items()
    }
    keyed = persons.withColumns({**join_keys, FINGERPRINT: fingerprint(PERSON.names)})
    df = keyed if crashes is None else join_lookup(keyed, crashes, ["accident_no"])
    df = df.withColumn(_WANTED, F.lit(True) if wanted is None else wanted).withColumns(
        output_exprs
    )
    # Impute enclosure even for filtered-out rows, as protection probabilities are grouped by it.
    needs_imputation = F.isnull("in_metal_box") | (
        F.col(_WANTED) & F.isnull("unprotected")
    )
    return stage(
        _with_recorded_flags(df, vehicles, list(join_keys), key_source=keyed).select(
            *(F.col(f"_kept_{name}").alias(name) for name in keep),
            *FLAGS,
            _WANTED,
            F.when(needs_imputation, F.col(FINGERPRINT)).alias(FINGERPRINT),
        )
    )


def fit_flag_imputer(
    persons: DataFrame,
    invert_protection: bool = False,
    seed: int = IMPUTATION_SEED,
    runs: int | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Fit flag probabilities on ``persons`` and return a function that imputes any subset of it.

    ``persons`` is the full output of ``materialise_recorded_flags``, with duplicates numbered.
    Enclosure is sampled from its observed distribution. Protection is then sampled conditional on
    enclosure; ``invert_protection`` inverts those probabilities to model a worst case. If ``runs``
    is set, the rows to impute need a ``RUN`` column, and each run is sampled independently.
    """
    row_key = [FINGERPRINT, COPY] if runs is None else [FINGERPRINT, COPY, RUN]
    enclosure_draw, protection_draw = (
        uniform_by_key(row_key, seed, name) for name in FLAGS
    )
    weighted = persons.select(*FLAGS, FINGERPRINT, COPY, F.lit(1).alias(COPIES))
    imputed_enclosure = fit_flag_probabilities(
        weighted, "in_metal_box", weight=COPIES
    ).fill(enclosure_draw)

    if runs is not None:
        # Pre-aggregate so that only the few rows with unknown enclosure are replicated individually.
        is_known = F.isnotnull("in_metal_box")
        known_counts = (
            weighted.filter(is_known).groupBy(*FLAGS).agg(F.count("*").alias(COPIES))
        )
        weighted = replicate_per_run(
            weighted.filter(~is_known).unionByName(known_counts, True), runs
        )
    with_enclosure = weighted.withColumn("in_metal_box", imputed_enclosure)
    protection_probs = fit_flag_probabilities(
        with_enclosure, "unprotected", COPIES, within="in_metal_box", runs=runs
    )
    if invert_protection:
        protection_probs = protection_probs.inverted()

    return lambda df: (
        df.withColumn("in_metal_box", imputed_enclosure)
        .withColumn("unprotected", protection_probs.fill(protection_draw))
        .fillna(codes.UNKNOWN, list(FLAGS))
    )


def shares_per_accident(persons: DataFrame, unprotected: Column) -> DataFrame:
    """Compute each crash's person count, mean ``unprotected``, and age and sex proportions."""
    indicators = {
        **one_hot(F.col("age_group"), codes.AGE_FEATURES),
        **one_hot(F.col("sex"), codes.SEX_FEATURES),
    }
    person_count = F.count("*")
    return persons.groupBy("accident_no").agg(
        person_count.alias("persons"),
        F.avg(unprotected).alias("unprotected_ratio"),
        *(
            (F.sum(indicator) / person_count).alias(name)
            for name, indicator in indicators.items()
        ),
    )


def unprotected_ratios(persons: DataFrame, unprotected: Column) -> DataFrame:
    """Compute ``unprotected_ratio`` per crash as the mean of ``unprotected``, ignoring nulls."""
    return persons.groupBy("accident_no").agg(
        F.avg(unprotected).alias("unprotected_ratio")
    )


def _with_recorded_flags(
    persons: DataFrame,
    vehicles: DataFrame,
    join_keys: Sequence[str],
    key_source: DataFrame | None,
) -> DataFrame:
    """Add ``vehicle_type`` and both flags (null if unknown), joining vehicles on ``join_keys``.

    Hot keys are detected from ``key_source``. If it is None, the join must have no hot keys.
    """
    flagged = persons.withColumns(
        {
            "in_metal_box": crash.enclosed_flag_from_road_user(),
            "unprotected": crash.unprotected_flag(),
        }
    )
    vehicle_types = clean_vehicles(vehicles).select(*VEHICLE_KEY, "vehicle_type")
    vehicle_types = vehicle_types.toDF(*join_keys, "vehicle_type")
    deduplicate = partial(type_per_vehicle, key=join_keys)
    if key_source is None:
        joined = flagged.join(deduplicate(vehicle_types), list(join_keys), "left")
    else:
        joined = join_aggregated(
            flagged, vehicle_types, join_keys, deduplicate, "left", key_source
        )
    return joined.withColumn(
        "in_metal_box", F.coalesce(crash.enclosed_flag_from_vehicle(), "in_metal_box")
    )

"""Column predicates shared by the crash analyses.

All are built-in Spark expressions, so they stay inside whole-stage code generation and
push down to the scan where the source allows. A null input makes every predicate
false in a filter, matching SQL three-valued logic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens import vocab


def is_driver(col: str = "PRSN_TYPE_ID") -> Column:
    """Person type names a driver (case-sensitive substring ``DRIVER``)."""
    return F.col(col).contains("DRIVER")


def is_car_text(col: str = "VEH_BODY_STYL_ID") -> Column:
    """Body style text contains ``CAR``; sport utility vehicles and vans do not."""
    return F.col(col).contains("CAR")


def one_of(col: str, values: Iterable[str]) -> Column:
    """Exact membership in a literal list."""
    return F.col(col).isin(list(values))


def is_car(col: str = "VEH_BODY_STYL_ID") -> Column:
    return one_of(col, vocab.CARS)


def is_car_or_pickup(col: str = "VEH_BODY_STYL_ID") -> Column:
    return one_of(col, vocab.CARS_AND_PICKUPS)


def is_heavy_damage() -> Column:
    """Either damage scale is above level 4."""
    return one_of("VEH_DMAG_SCL_1_ID", vocab.HEAVY_DAMAGE) | one_of(
        "VEH_DMAG_SCL_2_ID", vocab.HEAVY_DAMAGE)


def is_heavy_damage_flag() -> Column:
    """Like :func:`is_heavy_damage` but false, never null, when a scale is null."""
    return F.coalesce(one_of("VEH_DMAG_SCL_1_ID", vocab.HEAVY_DAMAGE), F.lit(False)) | F.coalesce(
        one_of("VEH_DMAG_SCL_2_ID", vocab.HEAVY_DAMAGE), F.lit(False))


def is_insured(col: str = "FIN_RESP_TYPE_ID") -> Column:
    """Proof of financial responsibility: neither null nor ``NA``."""
    return F.col(col).isNotNull() & (F.col(col) != vocab.NOT_APPLICABLE)


def is_killed(col: str = "DEATH_CNT") -> Column:
    """The person died: ``DEATH_CNT`` is exactly 1."""
    return F.col(col) == 1


def is_casualty(col: str = "PRSN_INJRY_SEV_ID") -> Column:
    return one_of(col, vocab.CASUALTY)


def is_injured(col: str = "PRSN_INJRY_SEV_ID") -> Column:
    return one_of(col, vocab.INJURED)


def has_valid_licence_class(col: str = "DRVR_LIC_CLS_ID") -> Column:
    return one_of(col, vocab.LICENCE_CLASSES)


def has_licence_type(col: str = "DRVR_LIC_TYPE_ID") -> Column:
    return one_of(col, vocab.LICENCE_TYPES)


def is_speeding_charge(col: str = "CHARGE") -> Column:
    """Charge text contains ``SPEED`` (case-sensitive)."""
    return F.col(col).contains("SPEED")


def is_speeding_charge_any_case(col: str = "CHARGE") -> Column:
    """Charge text contains ``SPEED`` in any letter case."""
    return F.upper(F.col(col)).contains("SPEED")


def is_alcohol_factor() -> Column:
    """Either contributing factor of the unit names alcohol."""
    return one_of("CONTRIB_FACTR_1_ID", vocab.ALCOHOL_FACTORS) | one_of(
        "CONTRIB_FACTR_2_ID", vocab.ALCOHOL_FACTORS)


def count_if(pred: Column) -> Column:
    """Number of rows where ``pred`` is true (null counts as false)."""
    return F.count(F.when(pred, F.lit(1)))

"""Setting columns that identify an experiment for each machine kind."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rigline.functions.columns import built_once

from rigline.functions.columns import all_not_null, column

SETTING_COLUMNS = ("n_ul", "t_drying", "t_duration")

# Rotary dryers are configured by rotation speed and temperature, pulse dryers by pulse duration.
SETTING_COLUMNS_BY_KIND = {"rotary": ("n_ul", "t_drying"), "pulse": ("t_duration",)}
MACHINE_KINDS = tuple(SETTING_COLUMNS_BY_KIND)

# Headers used for the setting columns in protocols, lab sheets and exports.
SETTING_HEADERS = {"n_ul": "n_UL", "t_drying": "T_drying", "t_duration": "t_duration"}


@built_once
def kind_uses(name: str) -> Column:
    """Return true where the row's ``kind`` uses the given setting column."""
    kinds = [
        kind for kind, columns in SETTING_COLUMNS_BY_KIND.items() if name in columns
    ]
    return F.expr(" OR ".join(f"kind = '{kind}'" for kind in kinds))


def mask_unused_settings() -> dict[str, Column]:
    """Return expressions that null out the settings not used by the row's ``kind``."""
    return {name: F.when(kind_uses(name), column(name)) for name in SETTING_COLUMNS}


@built_once
def setting_is_complete() -> Column:
    """Return true where ``kind`` is known and all of its setting columns are non-null."""
    checks = [
        F.when(column("kind") == kind, all_not_null(columns))
        for kind, columns in SETTING_COLUMNS_BY_KIND.items()
    ]
    return F.coalesce(*checks, F.lit(False))

"""Crash extract tables: type contract, readers and de-duplication.

The extracts carry no enforced key. Every analysis starts from the de-duplicated table
(rows equal in every column, nulls equal, are kept once), because exact duplicates are
transmission artefacts while near copies that differ in any column are real rows.

Readers bind columns by name. Columns named in the contract are cast to their declared
type; any other column passes through unchanged, so a wider extract still de-duplicates
on everything it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()

# Declared type of every known column, per table, in extract order.
CONTRACT: dict[str, dict[str, T.DataType]] = {
    "crashes": {
        "CRASH_ID": _L, "CRASH_TS": _TS, "RPT_TS": _TS, "CNTY_ID": _I, "CITY_NAME": _S,
        "LATITUDE": _D, "LONGITUDE": _D, "CRASH_SPEED_LIMIT": _I, "WTHR_COND_ID": _S,
        "LIGHT_COND_ID": _S,
    },
    "units": {
        "CRASH_ID": _L, "UNIT_NBR": _I, "UNIT_DESC_ID": _S, "VEH_PARKED_FL": _S,
        "VEH_HNR_FL": _S, "VEH_LIC_STATE_ID": _S, "VIN": _S, "VEH_MOD_YEAR": _I,
        "VEH_COLOR_ID": _S, "VEH_MAKE_ID": _S, "VEH_BODY_STYL_ID": _S, "FIN_RESP_TYPE_ID": _S,
        "VEH_DMAG_SCL_1_ID": _S, "VEH_DMAG_SCL_2_ID": _S, "CONTRIB_FACTR_1_ID": _S,
        "CONTRIB_FACTR_2_ID": _S, "DEATH_CNT": _I,
    },
    "primary_person": {
        "CRASH_ID": _L, "UNIT_NBR": _I, "PRSN_NBR": _I, "PRSN_TYPE_ID": _S,
        "PRSN_INJRY_SEV_ID": _S, "PRSN_AGE": _I, "PRSN_ETHNICITY_ID": _S, "PRSN_GNDR_ID": _S,
        "PRSN_EJCT_ID": _S, "PRSN_AIRBAG_ID": _S, "PRSN_HELMET_ID": _S, "PRSN_ALC_RSLT_ID": _S,
        "PRSN_DRG_RSLT_ID": _S, "TOT_INJRY_CNT": _I, "DEATH_CNT": _I, "DRVR_LIC_TYPE_ID": _S,
        "DRVR_LIC_STATE_ID": _S, "DRVR_LIC_CLS_ID": _S, "DRVR_ZIP": _S,
    },
    "charges": {
        "CRASH_ID": _L, "UNIT_NBR": _I, "PRSN_NBR": _I, "CHARGE": _S, "CITATION_NBR": _S,
    },
    "damages": {"CRASH_ID": _L, "DAMAGED_PROPERTY": _S},
    "endorsements": {"CRASH_ID": _L, "UNIT_NBR": _I, "DRVR_LIC_ENDORS_ID": _S},
    "restrictions": {"CRASH_ID": _L, "UNIT_NBR": _I, "DRVR_LIC_RESTRIC_ID": _S},
    "restraint_use": {"CRASH_ID": _L, "UNIT_NBR": _I, "PRSN_NBR": _I, "PRSN_REST_ID": _S},
}

TABLE_NAMES = tuple(CONTRACT)

# The four extracts the ten analyses read.
ANALYSIS_TABLES = ("primary_person", "units", "charges", "damages")

# The extracts whose keys are validated.
KEYED_TABLES = ("crashes", "units", "primary_person", "charges", "damages", "endorsements", "restrictions")


def contract_schema(name: str) -> T.StructType:
    """The declared schema of a table, all columns nullable."""
    return T.StructType([T.StructField(c, t, True) for c, t in CONTRACT[name].items()])


def apply_contract(df: DataFrame, name: str) -> DataFrame:
    """Cast the contract's columns of ``df`` by name; other columns pass through.

    Text that does not parse as the declared type becomes null instead of failing the
    job, so one malformed value cannot stop a load. Columns already of the declared type
    are left as they are.
    """
    declared = CONTRACT[name]
    current = dict(df.dtypes)
    exprs = []
    for field in df.schema.fields:
        want = declared.get(field.name)
        if want is None or field.dataType == want:
            exprs.append(F.col(field.name))
        elif isinstance(want, T.TimestampNTZType) and isinstance(field.dataType, T.TimestampType):
            exprs.append(F.col(field.name).cast(want).alias(field.name))
        else:
            exprs.append(F.col(field.name).try_cast(want).alias(field.name))
    missing = [c for c in declared if c not in current]
    if missing:
        raise ValueError(f"table {name} lacks contract columns {missing}")
    return df.select(*exprs)


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of one extract under ``base_dir``: ``<base_dir>/<name>.<fmt>``."""
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet",
               infer_schema: bool = False) -> DataFrame:
    """Read one raw extract (duplicates included) and apply the type contract.

    ``fmt`` is ``parquet`` or ``csv``. CSV files need a header row; fields are read as
    text (or inferred with ``infer_schema``) and then cast by name, so column order in
    the file does not matter and ZIP codes keep their leading zeros. An empty CSV field
    is null; ``NA``, ``UNKNOWN`` and other labels stay ordinary strings.
    """
    if name not in CONTRACT:
        raise ValueError(f"unknown crash table {name!r}; known: {', '.join(TABLE_NAMES)}")
    path = table_path(base_dir, name, fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        reader = (spark.read.option("header", True).option("inferSchema", infer_schema)
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
        df = reader.csv(path)
        if infer_schema:
            # Inference turns all-digit VINs, ZIP codes and colours into numbers, which
            # loses leading zeros; columns that the contract has as text are read as text.
            df = reader.schema(_with_text(df.schema, name)).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return apply_contract(df, name)


def _with_text(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType([
        T.StructField(f.name, T.StringType(), True) if isinstance(CONTRACT[name].get(f.name), T.StringType) else f
        for f in schema.fields
    ])


def dedup(df: DataFrame) -> DataFrame:
    """Keep one copy of rows that are equal in every column (nulls compare equal)."""
    return df.dropDuplicates()


def dedup_by_crash(df: DataFrame) -> DataFrame:
    """Like :func:`dedup`, for wide rows with few copies: rows are dealt by crash first.

    No task then holds the distinct rows of a whole input split, and a join on CRASH_ID
    afterwards needs no second shuffle.
    """
    return df.repartition("CRASH_ID").dropDuplicates()


def dedup_by_unit(df: DataFrame) -> DataFrame:
    """Like :func:`dedup_by_crash`, for rows that are joined on CRASH_ID and UNIT_NBR afterwards."""
    return df.repartition("CRASH_ID", "UNIT_NBR").dropDuplicates()


class CrashTables:
    """Lazily loaded crash extracts under one base directory.

    ``raw(name)`` is the extract as read; ``clean(name)`` is its de-duplicated form.
    Nothing is read until a table is asked for, and each DataFrame is built once per
    bundle, so analyses sharing a bundle share one plan per table.
    """

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt
        self._raw: dict[str, DataFrame] = {}
        self._clean: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame],
                    deduplicated: bool = False) -> "CrashTables":
        """A bundle over DataFrames already in hand, such as written clean tables."""
        bundle = cls(spark, "", "parquet")
        for name, df in frames.items():
            typed = apply_contract(df, name)
            bundle._raw[name] = typed
            if deduplicated:
                bundle._clean[name] = typed
        return bundle

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.base_dir, name, self.fmt)
        return self._raw[name]

    def clean(self, name: str) -> DataFrame:
        if name not in self._clean:
            self._clean[name] = dedup(self.raw(name))
        return self._clean[name]

    # Short names for the de-duplicated tables.
    @property
    def persons(self) -> DataFrame:
        return self.clean("primary_person")

    @property
    def units(self) -> DataFrame:
        return self.clean("units")

    @property
    def charges(self) -> DataFrame:
        return self.clean("charges")

    @property
    def damages(self) -> DataFrame:
        return self.clean("damages")

    @property
    def crashes(self) -> DataFrame:
        return self.clean("crashes")

    @property
    def endorsements(self) -> DataFrame:
        return self.clean("endorsements")

    @property
    def restrictions(self) -> DataFrame:
        return self.clean("restrictions")

"""Column names, account labels and period labels of the P&L ledger.

One frozen dataclass holds every name the operators refer to, so a ledger with a
different header or labels only needs another ``LedgerLayout``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Month amount columns of the ledger, January to December.
MONTH_COLUMNS = (
    "Vr_Ene_SUM", "Vr_Feb_SUM", "Vr_Mar_SUM", "Vr_Abr_SUM", "Vr_May_SUM", "Vr_Jun_SUM",
    "Vr_Jul_SUM", "Vr_Ago_SUM", "Vr_Sep_SUM", "Vr_Oct_SUM", "Vr_Nov_SUM", "Vr_Dic_SUM",
)
# Spanish month names used as report column names and as MES labels, January first.
MONTH_NAMES = (
    "ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO",
    "JULIO", "AGOSTO", "SEPTIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE",
)
# Stored quarter total columns and their report names.
QUARTER_COLUMNS = ("Vr_T1_SUM", "Vr_T2_SUM", "Vr_T3_SUM", "Vr_T4_SUM")
QUARTER_NAMES = ("TRIMESTRE_1", "TRIMESTRE_2", "TRIMESTRE_3", "TRIMESTRE_4")
SHARE_COLUMNS = (
    "Porc_Distribucion_T1_SUM", "Porc_Distribucion_T2_SUM",
    "Porc_Distribucion_T3_SUM", "Porc_Distribucion_T4_SUM",
)
ANNUAL_NAME = "TOTAL_ANUAL"

# Top-level account labels the facts filter on, and the budget company name.
SALES_LABEL = "739-VENTAS TOTALES"
COST_LABEL = "1123-COSTO TOTAL"
BUDGET_COMPANY = "PRESUPUESTOS"

# Cell values that mean "missing" in the ledger text columns.
NULL_TOKENS = ("NULL", "null", "")
# Accent fold of the staging clean: each character of FOLD_FROM maps to the
# character at the same position of FOLD_TO; U+FFFD (a lost letter) is deleted.
FOLD_FROM = "áéíóúÁÉÍÓÚüÜñÑ"
FOLD_TO = "aeiouAEIOUuUnN"
LOST_LETTER = "�"

TEXT_DIMENSIONS = (
    "Negocio", "Linea", "Cia", "Nombre_Cia", "Pais_Territorio_Negocio", "Objeto",
    "Nivel1", "Nivel2", "Nivel3", "Nivel4", "Nivel5", "Nivel6", "Nivel7", "Nivel8", "Nivel9",
)


def _ledger_schema() -> T.StructType:
    fields = [T.StructField("Ano", T.IntegerType())]
    fields += [T.StructField(c, T.StringType()) for c in TEXT_DIMENSIONS]
    amounts = MONTH_COLUMNS + QUARTER_COLUMNS + SHARE_COLUMNS
    fields += [T.StructField(c, T.DoubleType()) for c in amounts]
    fields.append(T.StructField("VARIACIONES", T.StringType()))
    return T.StructType(fields)


LEDGER_SCHEMA = _ledger_schema()

# Grouping keys of the two facts that feed the serving tables.
COST_KEYS = (
    "Ano", "Negocio", "Linea", "Pais_Territorio_Negocio",
    "Nivel1", "Nivel2", "Nivel3", "Nivel4", "Nivel9",
)
SALES_KEYS = ("Ano", "Negocio", "Linea", "Pais_Territorio_Negocio", "Nivel1")

# Natural key of a ledger row across re-issued exports.
NATURAL_KEY = (
    "Ano", "Cia", "Negocio", "Linea", "Objeto", "Pais_Territorio_Negocio",
    "Nivel1", "Nivel2", "Nivel3", "Nivel4", "Nivel5", "Nivel6", "Nivel7", "Nivel8", "Nivel9",
)


@dataclass(frozen=True)
class LedgerLayout:
    """Names of the ledger's columns, labels and report measures."""

    year: str = "Ano"
    company_name: str = "Nombre_Cia"
    territory: str = "Pais_Territorio_Negocio"
    unit: str = "Negocio"
    line: str = "Linea"
    account: str = "Nivel1"
    month_columns: tuple[str, ...] = MONTH_COLUMNS
    month_names: tuple[str, ...] = MONTH_NAMES
    quarter_columns: tuple[str, ...] = QUARTER_COLUMNS
    quarter_names: tuple[str, ...] = QUARTER_NAMES
    annual_name: str = ANNUAL_NAME
    sales_label: str = SALES_LABEL
    cost_label: str = COST_LABEL
    budget_company: str = BUDGET_COMPANY
    null_tokens: tuple[str, ...] = NULL_TOKENS
    cost_keys: tuple[str, ...] = COST_KEYS
    sales_keys: tuple[str, ...] = SALES_KEYS
    natural_key: tuple[str, ...] = NATURAL_KEY
    schema: T.StructType = field(default=LEDGER_SCHEMA, compare=False)
    period_label: str = "MES"
    period_value: str = "TOTAL_MES"
    period_date: str = "Periodo"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def double_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, T.DoubleType)]

    @property
    def text_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, T.StringType)]


DEFAULT_LAYOUT = LedgerLayout()

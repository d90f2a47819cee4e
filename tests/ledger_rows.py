"""Build small ledgers in the ledger's schema for tests."""

from __future__ import annotations

from ledgerspark.layout import COST_LABEL, LEDGER_SCHEMA, MONTH_COLUMNS, QUARTER_COLUMNS, SALES_LABEL


def ledger_row(unit, line, company, territory, account, detail, months, quarters, year=2019, **extra):
    values = {f.name: None for f in LEDGER_SCHEMA.fields}
    values.update({"Ano": year, "Negocio": unit, "Linea": line, "Cia": "01", "Nombre_Cia": company,
                   "Pais_Territorio_Negocio": territory, "Objeto": "00000001", "Nivel1": account,
                   "Nivel9": detail})
    padded = list(months) + [0.0] * (12 - len(months))
    values.update(dict(zip(MONTH_COLUMNS, padded)))
    values.update(dict(zip(QUARTER_COLUMNS, list(quarters) + [0.0] * (4 - len(quarters)))))
    values.update(extra)
    return tuple(values[f.name] for f in LEDGER_SCHEMA.fields)


S, C = SALES_LABEL, COST_LABEL

# Eight rows that pin the report rules: signs net before abs, null months,
# budget and unnamed companies, zero sales, territories without sales.
GOLDEN = [
    ledger_row("0007", "003", "ACME", "COLOMBIA", S, None, [-100, -200, 0], [-300]),
    ledger_row("0007", "003", "ACME", "COLOMBIA", S, None, [20, None, 0], [20]),
    ledger_row("0007", "003", "PRESUPUESTOS", "COLOMBIA", S, None, [-999, -999, -999], [-2997]),
    ledger_row("0007", "003", None, "COLOMBIA", S, None, [-5, -5, -5], [-15]),
    ledger_row("0007", "003", "ACME", "COLOMBIA", C, "MATERIAL", [50, 80, 10], [140]),
    ledger_row("0007", "003", "ACME", "COLOMBIA", C, "REBATE", [-10, None, 0], [-10]),
    ledger_row("0001", "074", "ACME", "PERU", S, None, [-40, 0, 0], [-40]),
    ledger_row("0001", "074", "ACME", "PANAMA", C, "MATERIAL", [30, 0, 0], [30]),
]


def golden_ledger(spark):
    rows = [tuple(float(v) if isinstance(v, int) and not isinstance(v, bool) and i >= 16 else v
                  for i, v in enumerate(r)) for r in GOLDEN]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)

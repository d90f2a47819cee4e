"""Plain-Python statements of what the export and ledger jobs return, row by row."""

from __future__ import annotations

import csv
import io
import re

from ledgerspark.layout import FOLD_FROM, FOLD_TO, LEDGER_SCHEMA, LOST_LETTER

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")
INTEGER = re.compile(r"-?[0-9]+")
TOKENS = {"NULL", "null", ""}
FOLD = {ord(a): b for a, b in zip(FOLD_FROM, FOLD_TO)} | {ord(LOST_LETTER): None}


def fold(value):
    return None if value is None else value.translate(FOLD)


def records(content: bytes) -> list[list[str]]:
    text = content.decode("latin-1")
    rows = list(csv.reader(io.StringIO(text, newline=""), delimiter="|", quotechar='"', doublequote=True,
                           strict=False))
    return [r for r in rows if r]


def stage_file(content: bytes):
    """``(rejected, rows, malformed)`` of one export file."""
    recs = records(content)
    header = [h.replace(" ", "_") for h in recs[0]]
    numeric = {f.name: NUMBER for f in LEDGER_SCHEMA.fields if f.dataType.typeName() == "double"} | {"Ano": INTEGER}
    malformed, rows = [], []
    for no, rec in enumerate(recs[1:], start=1):
        if len(rec) != len(header):
            malformed.append((no, "field_count", len(rec)))
            continue
        values = dict(zip(header, rec))
        if any(c in values and values[c] not in TOKENS and not pattern.fullmatch(values[c])
               for c, pattern in numeric.items()):
            malformed.append((no, "bad_number", len(rec)))
            continue
        row = []
        for f in LEDGER_SCHEMA.fields:
            v = values.get(f.name)
            v = None if v is None or v in TOKENS else v
            if f.dataType.typeName() == "string":
                row.append(fold(v))
            elif f.dataType.typeName() == "integer":
                row.append(None if v is None else int(v))
            else:
                row.append(None if v is None else float(v))
        rows.append(tuple(row))
    return bool(malformed), rows, malformed

"""Small registration inputs used across the tests."""

from __future__ import annotations

import os

HEADER = (
    "VIN (1-10),County,City,State,Postal Code,Model Year,Make,Model,Electric Vehicle Type,"
    "Clean Alternative Fuel Vehicle (CAFV) Eligibility,Electric Range,Base MSRP,Legislative District,"
    "DOL Vehicle ID,Vehicle Location,Electric Utility,2020 Census Tract"
)

BATTERY, HYBRID = "All-Electric Vehicle (BEV)", "Plug-in Hybrid Vehicle (PHEV)"

# A made-up delivery company's vans and cars in two made-up towns, some with fields left open.
SAMPLE_TYPED = [
    ("VAN0000001", "Quillon", "Peatmoor", "WA", "98277", 2012, "MERROW", "Carryall", BATTERY, "Not researched",
     None, None, "39", 700300, "POINT (-122.61 48.29)", "SKERRY PUD", "53057950400"),
    ("VAN0000002", "Quillon", "Peatmoor", "WA", "98277", 2012, "MERROW", "Carryall", BATTERY, "Long range",
     61, 24500, "39", 700301, None, "SKERRY PUD", "53057950400"),
    ("CAR0000001", "Ostley", "Saltreach", "WA", "98501", 2018, "TAMBER", "Finch", HYBRID, "Short range",
     17, 31250, None, 812, "POINT (-122.9 47.03)", "TIDEWAY || SKERRY PUD", None),
    ("CAR0000002", "Ostley", "Saltreach", "WA", "98502", None, "TAMBER", "Finch", HYBRID, None,
     0, 0, "22", None, "POINT EMPTY", None, "53067010200"),
    ("VAN0000003", "Quillon", "Peatmoor", "WA", "98277", 2024, "MERROW", "Carryall", BATTERY, "Long range",
     240, 0, "10", 913555, "POINT (-122.61 48.29)", "SKERRY PUD", "53057950400"),
]


def csv_line(row: tuple, **changes: str) -> str:
    """A typed row as a CSV record; no field may need quotes."""
    from voltcensus.schema import COLUMNS

    fields = {c: "" if v is None else str(v) for c, v in zip(COLUMNS, row, strict=True)} | changes
    return ",".join(fields[c] for c in COLUMNS)


SAMPLE_ROWS = [csv_line(row) for row in SAMPLE_TYPED]
SAMPLE_CSV = HEADER + "\n" + "\n".join(SAMPLE_ROWS) + "\n"


def typed_row(**values):
    """A typed table row with every column NULL except those given."""
    from voltcensus.schema import COLUMNS

    unknown = set(values) - set(COLUMNS)
    if unknown:
        raise KeyError(unknown)
    return tuple(values.get(c) for c in COLUMNS)


def write_files(folder, files: dict[str, str | bytes]) -> str:
    """Write ``{name: text}`` into ``folder`` as UTF-8 bytes, exactly as given."""
    os.makedirs(folder, exist_ok=True)
    for name, content in files.items():
        data = content if isinstance(content, bytes) else content.encode("utf-8")
        with open(os.path.join(folder, name), "wb") as handle:
            handle.write(data)
    return str(folder)

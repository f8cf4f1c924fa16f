"""Record layouts of the encounter deliveries.

The canonical layout ("4800") is one row per encounter with 264 text columns:
20 header fields, 41 diagnosis/POA pairs, 31 procedure/date pairs and 50
revenue/charge pairs.  Inside the engine a row of this layout travels as a
single ``array<string>`` column (``layout_values``) so that wide rows never
blow up the plan; named columns are only produced at the file edges.

The legacy positional layout ("5200") is a headerless line of at least 521
fields, 143 of which carry data at fixed zero-based positions.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 20 header fields of the canonical layout, in file order.
HEADER_COLUMNS = (
    "PROVNUM", "PCN", "MRN", "SPTTYPE", "ADMDATE", "DISDATE", "TOTALCLM", "ZIP",
    "DOB", "SEX", "RACE", "ADMTYPE", "ADMSRC", "STATUS", "ATTMD", "OPERMD",
    "CONMD1", "CONMD2", "CONMD3", "PAYCODE1",
)

DX_SLOTS = 41  # principal diagnosis plus SECDX1..SECDX40
PX_SLOTS = 31  # principal procedure plus SECPRC1..SECPRC30
REV_SLOTS = 50  # REVCOD1/CHARGE1 .. REVCOD50/CHARGE50


@dataclass(frozen=True)
class RepeatingGroup:
    """A numbered family of (code, companion) column pairs.

    Slot 0 is the principal entry and carries irregular names; slot n >= 1
    is named ``{code_prefix}{n}`` / ``{companion_prefix}{n}{companion_suffix}``.
    """

    name: str
    slots: int
    principal_code: str
    principal_companion: str
    code_prefix: str
    companion_prefix: str
    companion_suffix: str = ""

    def code_name(self, slot: int) -> str:
        return self.principal_code if slot == 0 else f"{self.code_prefix}{slot}"

    def companion_name(self, slot: int) -> str:
        if slot == 0:
            return self.principal_companion
        return f"{self.companion_prefix}{slot}{self.companion_suffix}"

    def columns(self) -> list[str]:
        out: list[str] = []
        for s in range(self.slots):
            out += [self.code_name(s), self.companion_name(s)]
        return out


DIAGNOSES = RepeatingGroup("DX", DX_SLOTS, "PRDIAG", "PRDIAGPOA", "SECDX", "SECDX", "POA")
PROCEDURES = RepeatingGroup("PX", PX_SLOTS, "PRPROC", "PRPRDATE", "SECPRC", "SECDAT")


def _revenue_columns() -> list[str]:
    out: list[str] = []
    for n in range(1, REV_SLOTS + 1):
        out += [f"REVCOD{n}", f"CHARGE{n}"]
    return out


CANONICAL_LAYOUT: tuple[str, ...] = tuple(
    list(HEADER_COLUMNS) + DIAGNOSES.columns() + PROCEDURES.columns() + _revenue_columns()
)
assert len(CANONICAL_LAYOUT) == 264

# Zero-based index of each canonical column inside ``layout_values``.
POS = {name: i for i, name in enumerate(CANONICAL_LAYOUT)}

# Date columns of the canonical layout (MMDDYYYY text).
DATE_COLUMNS = ("ADMDATE", "DISDATE", "DOB", "PRPRDATE") + tuple(
    f"SECDAT{n}" for n in range(1, PX_SLOTS)
)

# Text the delivering systems use for a missing value; an empty field is
# missing as well.  These are the default missing-value markers of the
# pandas CSV reader that produced the original report files.
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _legacy_positions() -> dict[int, str]:
    pos = {
        1: "PCN", 3: "PROVNUM", 7: "DOB", 8: "ADMDATE", 9: "MRN", 11: "ZIP",
        13: "SEX", 14: "RACE", 16: "ADMTYPE", 17: "ADMSRC", 18: "STATUS",
        19: "DISDATE", 30: "TOTALCLM",
        505: "ATTMD", 507: "OPERMD", 509: "CONMD1", 510: "CONMD2", 511: "CONMD3",
        520: "PAYCODE1",
    }
    # Diagnoses: principal and 30 secondary pairs, two fields per slot.
    for n in range(0, 31):
        pos[336 + 2 * n] = DIAGNOSES.code_name(n)
        pos[337 + 2 * n] = DIAGNOSES.companion_name(n)
    # Procedures: principal and 30 secondary pairs, three fields per slot.
    for n in range(0, 31):
        pos[411 + 3 * n] = PROCEDURES.code_name(n)
        pos[412 + 3 * n] = PROCEDURES.companion_name(n)
    return dict(sorted(pos.items()))


# Zero-based legacy field position -> canonical column name, ascending.
LEGACY_POSITIONS: dict[int, str] = _legacy_positions()
assert len(LEGACY_POSITIONS) == 143
LEGACY_MIN_FIELDS = 521

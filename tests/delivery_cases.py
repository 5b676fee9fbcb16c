"""Small hand-made deliveries whose expected results were worked out by hand.

All ids, amounts and dates below are made up for the tests.
"""

from __future__ import annotations

from pathlib import Path

SYSTEM_FILES = {
    "100.csv": (
        "trxid,amount,type,transactiontime\n"
        "S00,500.00,CREDIT,2024-11-01 08:00:00\n"
        "S09,900.00,CREDIT,2024-11-01 08:30:00\n"
    ),
    "200.csv": (
        "trxid,amount,type,transactiontime\n"
        "S01,100.00,DEBIT,2024-11-01 23:59:59.999999\n"
        "S02,100.00,DEBIT,2024-11-01 09:00:00\n"
        "S10,100.00,DEBIT,2024-11-01 00:00:00\n"
        "S03,250.50,CREDIT,2024-11-02 23:59:59\n"
        "S04,75.00,CREDIT,2024-11-02 12:00:00\n"
        "S05,40.00,DEBIT,2024-11-02 13:00:00\n"
        "S06,0.00,CREDIT,2024-11-01 10:00:00\n"
        "S07,60.00,CREDIT,2024-11-03 00:00:00\n"
        "S08,10.005,DEBIT,2024-11-02 14:00:00\n"
        "S09,900.00,CREDIT,2024-11-01 08:30:00\n"
        "S11,,CREDIT,2024-11-02 15:00:00\n"
        "S01,999.00,CREDIT,2024-11-01 11:00:00\n"
    ),
}

BANK_FILES = {
    "bca_1.csv": (
        "uniqueidentifier,amount,date\n"
        "bca-1,-100.00,2024-11-01\n"
        "bca-2,250.50,2024-11-02\n"
        "bca-3,75.50,2024-11-02\n"
        "bca-4,60.00,2024-11-03\n"
        "bca-5,,2024-11-02\n"
        "dup-1,0.00,2024-11-01\n"
    ),
    "bni_1.csv": (
        "uniqueidentifier,amount,date\n"
        "bni-1,-10.01,2024-11-02\n"
        "bni-2,900.00,2024-11-01\n"
    ),
    "bri_1.csv": (
        "uniqueidentifier,amount,date\n"
        "bri-1,-100.00,2024-11-01\n"
        "bri-2,250.50,2024-11-02\n"
        "bri-3,40.00,2024-11-02\n"
        "dup-1,-40.00,2024-11-02\n"
    ),
    "mandiri_1.csv": (
        "uniqueidentifier,amount,date\n"
        "mandiri-1,75.00,2024-11-02\n"
        "mandiri-2,abc,2024-11-02\n"
    ),
}

START, END = "2024-11-01", "2024-11-02"

EXPECTED_PAIRS = {("S01", "bca-1"), ("S02", "bri-1"), ("S03", "bca-2"), ("S06", "dup-1"), ("S08", "bni-1")}
EXPECTED_SUMMARY = (9, 5, 4, "675.51", "460.51", "215.00")
EXPECTED_UNMATCHED_LEDGER = ["S10", "S04", "S05", "S11"]
EXPECTED_UNMATCHED_BANK = {"BCA": ["bca-3", "bca-5"], "BNI": ["bni-2"], "BRI": ["bri-3", "bri-2"]}


def write_files(folder: Path, files: dict[str, str]) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_text(text)
    return folder

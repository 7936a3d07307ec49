"""Reading CSV exports of the sheet tabs."""

from __future__ import annotations

from haulgeo.plans.loads import import_exported_tabs
from haulgeo.sources.tables import RAW_TABS


def test_line_breaks_in_cells_neither_split_rows_nor_stay(spark, tmp_path):
    # Cells made up for the test.
    cells = {"Ship_Zip": "501", "Customer": "7", "custname": '"Ann, ""A"" \\ Co\r\nÉté "', "shipdate": "2020-01-02", "Has_Stops_Over": "TRUE",
             "_Grand_Total_": '" $ 1,234.56 "', "T_L_H_Comments": '"\n"', "Posted": "FALSE", "Shipment_": "0012-SH"}
    names = RAW_TABS["raw_zip_to_zip"].names
    lines = [",".join(names), ",".join(cells.get(n, "") for n in names), "," * (len(names) - 1)]
    path = tmp_path / "export.csv"
    path.write_bytes("\n".join(lines).encode())
    first, second = (r.asDict() for r in import_exported_tabs(spark, {"raw_zip_to_zip": str(path)}).collect())
    assert {k: str(v) for k, v in first.items() if v is not None} == {
        "tab": "raw_zip_to_zip", "Ship_Zip": "501", "Customer": "7", "custname": 'Ann, "A" \\ CoÉté ', "shipdate": "2020-01-02", "Has_Stops_Over": "True",
        "_Grand_Total_": " $ 1,234.56 ", "Posted": "FALSE", "Shipment_": "0012-SH",
    }
    assert {k for k, v in second.items() if v is not None} == {"tab"}

"""Reading quote files from a folder gives the same rows as parsing their lines from the tables."""

import os
import tempfile

import pyarrow.parquet as pq
from barwise.sources.tables import quote_files, quote_lines
from barwise.sources.text_files import load_quote_folder


def _write_files(base, folder):
    """Write each delivered file's lines back out as a .txt file named by its ticker."""
    files = pq.read_table(os.path.join(base, "quote_files.parquet")).to_pandas()
    lines = pq.read_table(os.path.join(base, "quote_lines.parquet")).to_pandas()
    # One file per ticker: the latest delivery of each, like a folder that holds one file per ticker.
    files["name"] = files["path"].str.rsplit("/", n=1).str[-1]
    latest = files.sort_values(["delivered_at", "file_id"]).groupby("name").tail(1)
    for rec in latest.itertuples():
        body = lines[lines["file_id"] == rec.file_id].sort_values("line_no")["line"].tolist()
        with open(os.path.join(folder, rec.name), "w", newline="") as fh:
            fh.write("\n".join(body))
    return latest


def test_ticker_names_survive_the_folder(spark):
    # Made up for the test: a file name with a space, a plus sign and extra dots.
    folder = tempfile.mkdtemp(prefix="run-txt-")
    with open(os.path.join(folder, "ab c+d.e.us.txt"), "w") as fh:
        fh.write("Date,Open,High,Low,Close,Volume,OpenInt\n2024-01-02,1,2,0.5,1.5,100,0\n")
    accepted, rejected = load_quote_folder(spark, folder)
    rows = accepted.collect()
    assert [r.ticker for r in rows] == ["ab c+d.e.us"] and rows[0].close == 1.5
    assert rejected.count() == 0

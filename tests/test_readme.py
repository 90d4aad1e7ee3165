"""Test that the README's Python examples run as written."""

from __future__ import annotations

import re
from pathlib import Path

from tests.rows import write_monthly_file, source_row, make_source_table
from tests.support import collect_sorted_rows


def test_readme_examples_run_in_order(sample, source, tmp_path):
    write_monthly_file(
        source, "2025-01", make_source_table(source_row("2025-01-15 10:00:00"))
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    code = "\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL))
    paths = {"published": source, "tables": sample.path}
    namespace = {}
    exec(
        re.sub(
            r"/data/(\w+)",
            lambda match: paths.get(match[1], str(tmp_path / match[1])),
            code,
        ),
        namespace,
    )
    assert (
        collect_sorted_rows(namespace["report"])
        == collect_sorted_rows(namespace["store"].daily_report())
        == collect_sorted_rows(namespace["live"].daily_report())
    )
    assert namespace["report"].count() == 1

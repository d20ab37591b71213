import subprocess
import sys
from pathlib import Path

import pricewright

APPLICATION_SCRIPT = """
import sys

from pricewright.session import build_session
from pricewright.sources.scratch import materialized

spark = build_session("local[1]", {"spark.checkpoint.dir": sys.argv[1]})
table = materialized(spark.range(5))
print(table.count(), *table.inputFiles())
spark.stop()
"""


def test_application_cleans_up_only_its_own_scratch_tables(tmp_path):
    other_app_file = tmp_path / "scratch-of-another-application" / "table.parquet"
    other_app_file.parent.mkdir()
    other_app_file.touch()
    # The JVM inherits the captured stdout and stderr, so this also waits for the JVM to exit.
    result = subprocess.run(
        [sys.executable, "-c", APPLICATION_SCRIPT, str(tmp_path)],
        cwd=Path(pricewright.__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
        timeout=300,
    )
    n_rows, materialized_path = result.stdout.split()[-2:]
    assert n_rows == "5" and str(tmp_path) in materialized_path
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [other_app_file]

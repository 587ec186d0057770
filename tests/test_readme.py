"""Tests that the README's Python examples run as written."""

import re
from pathlib import Path

from tests.helpers import configured, make_order_file, write_files

TIME_ZONE_KEY = "spark.sql.session.timeZone"


def test_python_examples(spark, tmp_path, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    examples = "".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL))
    inbox = write_files(tmp_path, {"a.csv": make_order_file({}, {"profit": "-1"})})
    # The examples set the shared session's time zone. Restore it, as other tests rely on it.
    with configured(spark, {TIME_ZONE_KEY: spark.conf.get(TIME_ZONE_KEY)}):
        exec(examples.replace('"inbox"', repr(inbox)), {})
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|Sales_Fact|1|1|1|" in stdout
    assert "|paid|2|1|" in stdout
    assert "|2|2|-3.0|" in stdout

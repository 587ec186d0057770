"""Check that the Python example in the corpus package's README runs as written."""

import re
from pathlib import Path

import martwright.llm


def test_python_example(spark, small_data, tmp_path):
    readme = (
        Path(martwright.llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    )
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {"spark": spark, "data": small_data, "output": tmp_path}
    exec(example, namespace)
    assert (
        0
        < spark.read.parquet(f"{tmp_path}/clean").count()
        < namespace["documents"].count()
    )

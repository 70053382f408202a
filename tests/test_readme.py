import re
from pathlib import Path

from tests.support import rows, wrapped, write_parquet_file


def test_python_example_runs(spark, tmp_path):
    readme = (Path(__file__).parent.parent / "README.md").read_text("utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    changes = [
        wrapped(0, 1, "old"),
        wrapped(1, 1, "new"),
        wrapped(2, 2, deleted="true"),
    ]
    write_parquet_file(tmp_path / "topic" / "first.parquet", changes)
    namespace = {"spark": spark, "root": tmp_path}
    exec(example, namespace)
    assert rows(namespace["table"].read()) == [(1, "new")]

"""Smoke test for the README example."""

import re
from pathlib import Path


def test_library_example_runs(spark, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL).group(1), {})
    assert {"auroc", "tpr", "contributions"} <= set(
        re.findall(r"\w+", capsys.readouterr().out)
    )

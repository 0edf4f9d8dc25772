"""Guards on how the library uses Spark: no data through the driver, no Python on the data path."""

import pathlib
import re

LIBRARY = pathlib.Path(__file__).resolve().parent.parent / "heatspell"


def _sources():
    """The modules for weather series; the text operators in ``llm`` work on Arrow batches by design."""
    files = {p.relative_to(LIBRARY).as_posix(): p for p in LIBRARY.rglob("*.py")}
    return {name: p.read_text() for name, p in files.items() if not name.startswith("llm/")}


def test_no_pandas_conversion_rdds_or_python_udfs():
    for name, text in _sources().items():
        for pattern in [r"\.toPandas\(", r"\.rdd\b", r"@udf", r"F\.udf\(", r"pandas_udf", r"localCheckpoint"]:
            assert not re.search(pattern, text), f"{pattern} in {name}"


def test_nothing_is_collected():
    assert not {name for name, text in _sources().items() if ".collect()" in text}


def test_nothing_runs_at_import_time():
    import importlib

    for name in _sources():
        if name.endswith("__main__.py"):
            continue
        module = "heatspell." + name[: -len(".py")].replace("/", ".").replace(".__init__", "")
        importlib.import_module(module.rstrip("."))

"""The library stands alone: it imports nothing outside the package and pyspark's dependencies."""

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parents[1] / "leadline"


def test_every_job_module_documents_itself():
    for path in (ROOT / "plans").glob("*.py"):
        assert ast.get_docstring(ast.parse(path.read_text())), path

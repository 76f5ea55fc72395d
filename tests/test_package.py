"""The package works from a zip file, as shipped to a cluster's executors."""

from __future__ import annotations

import subprocess
import sys
import zipfile
from pathlib import Path

import citydesk


def test_import_from_zip(tmp_path):
    root = Path(citydesk.__file__).parent
    with zipfile.ZipFile(tmp_path / "lib.zip", "w") as out:
        for path in root.rglob("*.py"):
            out.write(path, path.relative_to(root.parent))
    code = f"import sys; sys.path[:0] = [{str(tmp_path / 'lib.zip')!r}]; import citydesk.jobs as j; print(j.__file__)"
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd=tmp_path, check=True)
    assert "lib.zip" in done.stdout

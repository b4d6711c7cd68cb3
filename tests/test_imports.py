"""Every module imports without a running Spark session."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parent.parent


def test_modules_import_without_a_session():
    modules = sorted(".".join(p.relative_to(ROOT).with_suffix("").parts)
                     for p in (ROOT / "innkeep").rglob("*.py") if p.name != "__main__.py")
    code = "import importlib\nfor m in %r:\n    importlib.import_module(m)\n" % modules
    done = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]

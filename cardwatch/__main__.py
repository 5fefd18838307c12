"""CLI entry point for ``python -m cardwatch`` and ``spark-submit``."""

from cardwatch.cli import main

raise SystemExit(main())

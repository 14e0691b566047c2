"""Entry point for ``python -m tidemark`` and for ``spark-submit``."""

from tidemark.cli import main

raise SystemExit(main())

"""Entry point for ``python -m scarpline`` and for ``spark-submit``."""

import sys

from scarpline.cli import main

if __name__ == "__main__":
    sys.exit(main())

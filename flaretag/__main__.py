"""Entry point for ``python -m flaretag`` and ``spark-submit``."""

from flaretag.cli import main

if __name__ == "__main__":
    main()

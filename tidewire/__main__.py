"""Entry point for ``python -m tidewire`` and ``spark-submit``."""

from tidewire.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m tidewire.llm`` and ``spark-submit``."""

from tidewire.llm.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point. Run it with ``python -m cabpulse`` or pass this script to ``spark-submit``."""

from cabpulse.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m rooftop` and `spark-submit`."""

from rooftop.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m tillworth` and `spark-submit`."""

from tillworth.cli import main

if __name__ == "__main__":
    main()

import sys

from quayline.cli import main

sys.exit(main())

from fulmen.cli import main

raise SystemExit(main())

from careledger.cli import main

raise SystemExit(main())

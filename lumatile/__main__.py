from lumatile.cli import main

main()

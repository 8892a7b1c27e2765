from starling.cli import main

main()

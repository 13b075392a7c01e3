from hotelpulse.cli import main

main()

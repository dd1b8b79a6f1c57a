from quarry.jobs import main

main()

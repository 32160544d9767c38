from hitlake.cli import main

main()

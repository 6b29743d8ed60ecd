from wavewarden.cli import main

main()

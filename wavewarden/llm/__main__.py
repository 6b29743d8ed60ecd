from wavewarden.llm.cli import main

main()

"""Extract the main text of web pages using composite text density."""

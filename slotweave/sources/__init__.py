"""Table sources and the bundled job inputs."""

"""HTML templates and default prompts bundled with the library."""

from importlib.resources import files


def read_template_file(file_name: str) -> str:
    """Return the contents of a template file in this package."""
    return files(__name__).joinpath(file_name).read_text(encoding="utf-8")

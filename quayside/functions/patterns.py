"""Text patterns used by the quality checks.

The patterns keep to syntax that both Java regular expressions and RE2 read
the same way, and spell out the whitespace class instead of using ``\\s``.
"""

# A name: one or more ASCII letters or whitespace (space, tab, newline,
# carriage return, form feed, vertical tab) and nothing else, not even a final
# line terminator, before which a dollar sign would match too.
NAME_PATTERN = r"^[A-Za-z \t\n\r\f\x0B]+\z"

# An e-mail address somewhere in the text: local part, '@', one or more
# dot-separated labels, then a dot and a top-level label of two or more letters.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"

# A web address somewhere in the text: lower-case http:// or https:// and a
# host of at least two dot-separated labels.
URL_PATTERN = r"https?://[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"

"""Tests for pattern- and assignment-based secret detection. All credentials are fake and grant no access."""

import hashlib
import re
import time

import pytest

from pricewright.llm.queries import secret_spans
from pricewright.llm.secret_scan import LITERAL, find_secrets, scan

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
]
SECRET = "k9!Zq#4wLm"


def reference_report(text):
    findings = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    )
    counts = [
        sum(finding[1] == pattern_index for finding in findings)
        for pattern_index in range(3)
    ]
    return (
        *counts,
        hashlib.sha256(
            ",".join(finding[2] for finding in findings).encode()
        ).hexdigest(),
    )


def literals(text):
    return [
        text[secret.start : secret.end]
        for secret in scan(text)
        if secret.kind == LITERAL
    ]


@pytest.mark.parametrize(
    "notation",
    [
        "é😀 db_pass = '{}'",
        'self.clientSecret: str = "{}"  # old',
        'const PRIVATE_KEY: &str = r"{}";',
        "DB_PASSWORD_PROD = '{}'",
        "dbPwd := `{}`",
        '{{"user": "jo", "auth.credentials": "{}"}}',
        "$config['dbpassword'] = '{}';",
        '\'signing_key\' => """{}""",',
        "export SMTP_PASS={}\nOTHER=1",
        "database:\n  passphrase: {}\n",
        'note: pwd = "{}"',
        "<accessKey>\n  {}\n</accessKey>",
        '<add key="ApiKey" value="{}"/>',
        '#define WIFI_PASS "{}"',
        "ENV DB_PASS {}",
        "login --passphrase {} --verbose",
        'client.setPassword("{}");',
        'value = os.getenv("DB_PASS", "{}")',
        'connect(host="db", pwd="{}")',
        'url = "Server=db;Pwd={};Pooling=true"',
        "link = https://example.com/a?x=1&auth={}&y=2",
        "link=postgres://jo:{}@db.example.com/shop",
        '- name: DB_PASS\n  value: "{}"',
        '{{"Name":"DB_PASS","Value":"{}"}}',
        "config: |\n  private_key: |-\n    {}\n  other: 1",
        'char pwd[32] = "{}";',
        'var pwd string = "{}"',
        "DB_PASS ?= {}",
        'String pwd =\n    "{}";',
        'pwd = os.environ.get("DB", "{}")',
        'auth = os.getenv("DB_PASS", default="{}")',
        'auth = os.getenv("DB_PASS", "{}")',
        'pwd = os.getenv("DB") or "{}"',
        'const pwd = process.env.DB ?? "{}";',
        'DB_PASS="${{DB:-{}}}"',
        "pwd: ${{shop.db:{}}}",
    ],
)
def test_detects_literal_assigned_to_sensitive_name(notation):
    assert literals(notation.format(SECRET)) == [SECRET]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ('a = "k9!Zq#4wLm"\nb = a\nother = "x7$Pq!2mNv"\ndb_pass = b', ["k9!Zq#4wLm"]),
        (
            'head = "k9!"; tail = "Zq#4"; db_pass = head + tail + "wLm"',
            ["k9!", "Zq#4", "wLm"],
        ),
        ('db_pass = (\n  "k9!Zq"\n  "#4wLm"\n)', ["k9!Zq", "#4wLm"]),
        ('part = "k9!Zq#"\ndb_pass = f"{part}4wLm"', ["k9!Zq#", "4wLm"]),
        ('PART=k9!Zq#4\nDB_PASS="${PART}wLm"\nAUTH=$PART', ["k9!Zq#4", "wLm"]),
        (
            'a = "x7$Pq!2mNv"\na = "k9!Zq#4wLm"\ndb_pass = a\na = "later!3Xy"',
            ["k9!Zq#4wLm"],
        ),
        ("passphrase: aGVsbG8gd29ybGQ=\n", ["aGVsbG8gd29ybGQ="]),
        ('db_pass = "k9!Z"\ndb_pass += "q#4wLm"', ["k9!Z", "q#4wLm"]),
        ("a: >\n  k9!Zq\n  #4wLm\ndb_pass: $a", ["k9!Zq\n  #4wLm"]),
    ],
    ids=[
        "aliases",
        "concatenation",
        "adjacent",
        "format",
        "shell",
        "reassignment",
        "padding",
        "appending",
        "block",
    ],
)
def test_propagates_constants_to_sensitive_names(source, expected):
    assert literals(source) == expected


@pytest.mark.parametrize(
    "source",
    [
        'colour = "k9!Zq#4wLm"',
        'TokenLexer = "k9!Zq#4wLm"',
        'bypass = "k9!Zq#4wLm"',
        'pwd_file = "/etc/app/k9Zq4wLm"',
        'if pwd == "k9!Zq#4wLm": pass',
        'pwd = os.environ["DATABASE_PWD"]',
        "pwd = read_vault2(path)",
        "pwd = request.form_value",
        'pwd = "${VAULT_PWD_2}"',
        'pwd = "changeme"',
        'pwd = ""',
        'pwd = "Please enter your word"',
        "They told a pass: mountains everywhere.",
        'auth:\n  "provider-2b7X": 1',
        'pwd = os.getenv("DB", None)',
        'pwd = decrypt("vault", "aes-256-gcm/v2")',
        "DB_PASS=${DB:?must-be-set-1st!}",
        "postgres://jo:${DB}@db.example.com and https://example.com:8080/@jo",
    ],
)
def test_ignores_non_secret_literals(source):
    assert scan(source) == []


@pytest.mark.parametrize(
    "piece",
    [
        *(
            "a=",
            'a="',
            "a",
            "a.",
            "<a>",
            "pwd = pwd + pwd + 'k9!Z'\n",
            '("a",',
            "--a",
            '"a=" + ',
            "a: ",
            " ",
        ),
        *("a=b +", "a=$b+", "--a +", '"+b=c +" + '),
        *(
            " a: |\n",
            "a=${a:",
            "://a:",
            "name=a,",
            'a=get("a",',
            "a=\n",
            "pwd += 'k9!Z'\n",
            "a[1",
        ),
    ],
)
def test_scans_adversarial_input_in_linear_time(piece):
    start = time.process_time()
    scan(f"token {piece * 30_000}(")
    assert time.process_time() - start < 5

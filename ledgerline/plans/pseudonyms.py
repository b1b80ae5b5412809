"""A copy of the billing tables that names nobody, for test systems and outside analysts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import email_key, name_key
from ledgerline.model import Tables
from ledgerline.sources.store import TableStore

# Columns with ids of customers or of rows that belong to them. Plan ids tell nothing about anybody.
KEYS = ("id", "customer_id", "subscription_id", "invoice_id")


def keyed_hash(secret: str, value: Column) -> Column:
    """64 hexadecimal digits that only someone with the secret can work out from a value."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:inner:"), value), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:outer:"), inner), 256)


def new_id(secret: str, old: Column) -> Column:
    """A new id in the form of a UUID; equal ids get equal ones."""
    return F.regexp_replace(keyed_hash(secret, old), "^(.{8})(.{4})(.{4})(.{4})(.{12}).*$", "$1-$2-$3-$4-$5")


def new_email(secret: str, email: Column) -> Column:
    """An invented mailbox. Spellings of one mailbox stay spellings of one: they differ in capitals only.

    64 letters come from the mailbox, and the spelling decides which of them are capitals. A blank email stays as it is.
    """
    mailbox = email_key(email)
    letters = F.translate(keyed_hash(secret, mailbox), "0123456789abcdef", "ghijklmnopabcdef")
    capitals = keyed_hash(secret, F.concat(F.lit("spelling:"), email))
    spelt = F.array_join(F.zip_with(
        F.split(letters, ""), F.split(capitals, ""), lambda letter, digit: F.when(digit > "7", F.upper(letter)).otherwise(letter)), "")
    return F.when(mailbox == "", email).otherwise(F.concat(spelt, F.lit("@example.test")))


def pseudonymised(t: Tables, secret: str) -> dict[str, DataFrame]:
    """All seven tables with new ids, names and mailboxes, and every other value as it was.

    Each row is rewritten on its own from the secret, so no list of old and new ids exists anywhere and nothing is
    shuffled. The secret is part of the running plan: keep the job's logs as safe as the secret.
    """
    out = {"plans": t.plans}
    for name, rows in t.items():
        if name != "plans":
            out[name] = rows.withColumns({c: new_id(secret, F.col(c)) for c in KEYS if c in rows.columns})
    out["customers"] = out["customers"].withColumns({
        "name": F.concat(F.lit("Customer "), F.substring(keyed_hash(secret, F.concat(F.lit("name:"), name_key(F.col("name")))), 1, 16)),
        "email": new_email(secret, F.col("email"))})
    return out


def write_pseudonymised_copy(store: TableStore, t: Tables, secret: str) -> DataFrame:
    """Write the copy of all seven tables and return its customers."""
    for name, rows in pseudonymised(t, secret).items():
        store.replace(name, rows)
    return store.read("customers").withColumnRenamed("id", "customer_id")

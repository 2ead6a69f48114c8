"""The words in URLs of adult, gambling, pharmacy, spam and advertising pages.

Strict terms leave no doubt: names of well-known sites, words with no other sense, and
pairs such as ``online casino``, which stand joined, hyphenated or with an underscore.
Soft terms also occur in harmless URLs.
"""

from __future__ import annotations


def _pairs(first: str, second: str) -> set[str]:
    return {a + join + b for a in first.split() for b in second.split() for join in ("", "-", "_")}


STRICT = {
    "adult": set(
        """
        anal-sex analsex bdsm blowjob blowjobs bukkake camgirl camgirls camsex camwhore camwhores creampie creampies cumshot cumshots
        cunnilingus deepthroat dildo dildos ecchi escorts fuck fucked fucking fucks gangbang gangbangs gloryhole handjob handjobs
        hardcore-sex hentai hookers livesex masturbating milf milfs porn porno pornos pornografia pornofilm
        pornofilme porns pornstar pornstars pornvideo pornvideos sexcam sexcams sexchat sexfilm sexfilme sexkontakte sexshop sexshops
        sextube sexvideo sexvideos shemale shemales threesome threesomes upskirt upskirts xrated x-rated xxx xxxvideo xxxvideos
        4tube adultfriendfinder ashleymadison bangbros beeg bongacams brazzers cam4 chaturbate drtuber eporner fapello hanime hclips
        literotica livejasmin motherless myfreecams naughtyamerica nhentai porn300 pornhd pornhub pornhubpremium pornmd pornpics porntrex
        realitykings redgifs redtube rule34 spankbang spankwire stripchat tnaflix tube8 txxx xhamster xhamsterlive xnxx xvideos youjizz youporn
        """.split()
    )
    | _pairs("adult nude porn sex xxx", "cam cams chat chats clip clips dvd dvds movie movies pic pics site sites tube tubes video videos webcam webcams")
    | _pairs("adult", "dating fun toy toys x xxx")
    | _pairs("free hot live", "porn porno sex xxx nudes")
    | _pairs("sex", "dating toy toys shop shops party hookup hookups")
    | _pairs("hot naked nude sexy", "babe babes girls milf milfs teens"),
    "gambling": set(
        """
        onlinecasino onlinecasinos sportsbetting sports-betting sportsbook sportsbooks sportwetten wettbonus apuestas-online judi-online
        judionline slot-gacor slotgacor slot88 togel 188bet 1xbet 22bet 777casino 888casino 888poker 888sport bet365 bet9ja betano betfair
        betfred betmgm betonline betsson betvictor betway bovada bwin casumo dafabet fanduel ladbrokes leovegas melbet mostbet paddypower
        parimatch partycasino partypoker pokerstars sbobet slotomania sportingbet tipico unibet williamhill
        """.split()
    )
    | _pairs(
        "bitcoin crypto free instant live lucky mobile online vip win",
        "bet bets betting bingo blackjack casino casinos gambling jackpot jackpots poker roulette slot slots",
    )
    | _pairs("bet bets betting bingo blackjack casino casinos jackpot poker roulette slot slots", "bonus bonuses free online spin spins tips vip win"),
    "pharmacy": set("kamagra rezeptfrei-kaufen".split())
    | _pairs(
        "buy cheap cheapest discount order online",
        "adderall ambien antibiotics cialis levitra med meds medication medications modafinil oxycodone pharmacy pharmacies phentermine pill pills "
        "sildenafil steroids tadalafil tramadol valium viagra xanax",
    )
    | _pairs("diet slimming weightloss enlargement erection", "pill pills")
    | _pairs("med meds pharmacy pill pills", "cheap discount online"),
    "spam": set(
        """
        bitcoin-doubler buy-backlinks buy-essay buy-essays buy-followers buy-likes buyfollowers buylikes crypto-giveaway earn-money-online
        easy-money easymoney free-gift-card free-gift-cards free-iphone freeiphone get-rich-quick getrichquick keygen keygens
        make-money-fast make-money-online makemoneyfast makemoneyonline warez
        """.split()
    )
    | _pairs("cheap fake replica", "handbag handbags rolex watches")
    | _pairs("fast instant payday quick", "cash loan loans")
    | _pairs("free win", "cash money prize prizes ringtones"),
    "advertising": set(
        """
        adclick adclicks adnxs adserver adservers adservice clickbank doubleclick exoclick googleadservices googlesyndication outbrain
        popads popunder popunders propellerads pubmatic rubiconproject taboola
        """.split()
    )
    | _pairs("ad ads", "banner banners click clicks server servers track tracker tracking"),
}
SOFT = {
    "adult": set(
        """
        adult adults amateur amateurs anal babe babes boobs busty cam cams cock dating erotic erotica erotik escort fetish fetishes girls
        hooker hookup hookups horny hot kinky lingerie naked nude nudes nudity onlyfans orgasm orgy playboy pornographic pornography pussy
        sex sexy slut sluts stripper strippers striptease swingers teen teens tits webcam webcams
        """.split()
    ),
    "gambling": set(
        """
        baccarat bet bets betting bingo blackjack bookmaker bookmakers casino casinos gamble gambler gamblers gambling jackpot jackpots
        odds poker roulette slot slots wager wagering wagers
        """.split()
    ),
    "pharmacy": set("cialis levitra pharmacy phentermine pill pills tramadol valium viagra xanax".split()),
    "spam": set("backlinks giveaway giveaways payday replica replicas".split()),
    "advertising": set("ads adverts affiliate affiliates banner banners popup popups sponsored".split()),
}
